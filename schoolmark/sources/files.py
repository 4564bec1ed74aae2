"""File utilities for any file system Spark supports, including local disk, HDFS and object stores."""

import json
import os
from collections.abc import Sequence
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory that may not exist yet. The `*_note` methods manage small JSON metadata files in it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI as resolved by Spark, so every node interprets the path the same way."""
        return self._file_system.makeQualified(self._locate(".")).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._locate("."))

    def contains(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def names(self) -> list[str]:
        if not self.contains("."):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._locate("."))
        )

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system."""
        if not self._file_system.rename(self._locate(name), target._locate(name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    def has_note(self, name: str) -> bool:
        return self.contains(f"{name}.json")

    def write_note(self, name: str, metadata: dict) -> None:
        with closing(
            self._file_system.create(self._locate(f"{name}.json"), True)
        ) as stream:
            stream.write(bytearray(json.dumps(metadata).encode()))

    def read_note(self, name: str) -> dict:
        """Read a JSON metadata file, returning an empty dict if it is missing or partially written."""
        file_path = self._locate(f"{name}.json")
        if not self._file_system.exists(file_path):
            return {}
        with closing(self._file_system.open(file_path)) as stream:
            try:
                return json.loads(stream.readAllBytes())
            except json.JSONDecodeError:
                return {}

    def clear_note(self, name: str) -> None:
        if self.has_note(name):
            self.write_note(name, {})

    def _locate(self, name: str) -> JavaObject:
        return self._path_type(os.path.join(self.path, name))

    @cached_property
    def _path_type(self) -> JavaClass:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._locate(".").getFileSystem(self._spark._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the metadata of all files under `paths` to detect added, removed or rewritten files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
