"""A resumable job run that can span multiple attempts."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from schoolmark.session import run_concurrently
from schoolmark.sources.file_layouts import FileLayout
from schoolmark.sources.warehouse import Store

# A DataFrame, or a factory that is called only if the output still needs to be written.
Output = DataFrame | Callable[[], DataFrame]


class RunPaused(Exception):
    """Raised when an attempt reaches its output limit with outputs still pending."""


class Run:
    """Writes job outputs, tagging them with the run id, if any, so that later attempts skip completed ones."""

    def __init__(
        self, run_id: str | None = None, max_outputs: int | None = None
    ) -> None:
        self.id = run_id
        self._allowance = max_outputs

    def has_written(self, store: Store, name: str) -> bool:
        return self.id is not None and store.written_by(name) == self.id

    def write(
        self, store: Store, outputs: Mapping[str, Output], **layouts: FileLayout
    ) -> None:
        """Overwrite the named datasets concurrently, using each one's file layout if given."""

        def write_output(name: str) -> None:
            output = outputs[name]
            store.replace(
                name,
                output if isinstance(output, DataFrame) else output(),
                self.id,
                layouts.get(name),
            )

        pending = [name for name in outputs if not self.has_written(store, name)]
        to_write = pending[: self._allowance]
        run_concurrently(store.spark, write_output, to_write)
        if self._allowance is not None:
            self._allowance -= len(to_write)
        if to_write != pending:
            raise RunPaused(f"Paused before {store.path(pending[len(to_write)])}")
