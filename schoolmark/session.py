"""Session defaults, shared scratch space and concurrent actions."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams keep one state row per school; with RocksDB, that state does not have to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying `overrides` on top of `SESSION_DEFAULTS`."""
    return (
        SparkSession.builder.appName("schoolmark")
        .config(map=SESSION_DEFAULTS | dict(overrides or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext, catalog and SQL settings, but no temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and survive executor loss.

    Sets it on the SparkContext if needed. Only local mode may leave it unset, defaulting to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if os.path.normpath(urlparse(configured_dir).path) not in current_dir:
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="schoolmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return os.path.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to avoid recomputation in plans that read it more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[str], object], names: Iterable[str]
) -> list:
    """Run a Spark action for each name concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    return [future.result() for future in futures]
