"""File access for Python tasks, which cannot use Spark's Hadoop file systems.

This module is pickled by value and sent to the executors, so it must not import from this package.
"""

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Spark URI, which has a scheme but is not percent-encoded."""
    if uri.startswith("/"):
        raise ValueError(
            f"{uri} names no file system, so each executor would look on its own disk"
        )
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
