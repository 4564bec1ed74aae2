"""A durable log of what a streaming source has emitted, which survives restarts of the stream planning process.

This module is pickled by value for that process, so any project modules it imports must be pickled by value too.
"""

import json
import sys
from dataclasses import dataclass

from pyarrow.fs import FileSelector
from pyspark import cloudpickle

from schoolmark.sources.arrow_files import resolve_uri

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Ledger:
    """A metadata log stored as a directory of JSON files, numbered from 0 and each containing a list."""

    folder: str

    def count(self) -> int:
        """Count the complete entries. A partially written last entry was never consumed, so its index can be reused."""
        file_system, root = resolve_uri(self.folder)
        file_infos = file_system.get_file_info(FileSelector(root, allow_not_found=True))
        if n_entries := sum(info.extension == "json" for info in file_infos):
            try:
                self.read(n_entries - 1)
            except json.JSONDecodeError:
                return n_entries - 1
        return n_entries

    def read(self, index: int) -> list:
        file_system, root = resolve_uri(self.folder)
        with file_system.open_input_file(f"{root}/{index}.json") as stream:
            return json.loads(stream.read())

    def write(self, index: int, entry: list) -> None:
        file_system, root = resolve_uri(self.folder)
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{index}.json") as stream:
            stream.write(json.dumps(entry).encode())
