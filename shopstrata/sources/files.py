"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.errors import ConcurrentRunError


def join_path(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (scheme and absolute path), so that every reader resolves it the same way."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _open(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each non-hidden entry in a folder to its size in bytes. Return an empty dict if the folder is missing."""
    file_system, hadoop_path = _open(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path, or 0 if it does not exist."""
    file_system, hadoop_path = _open(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def move(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, source = _open(spark, path)
    _, target = _open(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise ConcurrentRunError(
            f"Another run has written to {new_path}. Run one job per output folder."
        )


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def holds_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or contains only part files, partition folders and Spark marker files."""
    file_system, hadoop_path = _open(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    _, spark_output_glob = _open(
        spark, join_path(path, "{part-*,*=*,_*,.*.crc,.spark-staging-*}")
    )
    return len(file_system.globStatus(spark_output_glob)) == len(
        file_system.listStatus(hadoop_path)
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list ``path``, ``length`` and ``modificationTime`` of non-hidden files without reading them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata fingerprint that changes when a file under the paths is added, removed or rewritten."""
    files_df = list_files(spark, *paths)
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return f"{count}:{digest}"


class PrivateFolder:
    """A folder with a unique random name, so that deleting it never affects another run's files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join_path(parent, f"{prefix}-{uuid4().hex}")
        self._file_system, self._hadoop_path = _open(spark, self.path)
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


class Journal:
    """A job's durable commit log, stored as versioned JSON files. The highest version is the current state.

    Commits are atomic: each entry is written to a hidden temporary file and then renamed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.version = max(
            (int(name.removesuffix(".json")) for name in list_sizes(spark, folder)),
            default=0,
        )

    def latest(self) -> dict:
        """Return the latest entry known to this instance, or an empty dict if there is none."""
        return self.read(self.version) if self.version else {}

    def read(self, version: int) -> dict:
        file_system, path = _open(self._spark, self._entry(version))
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def record(self, entry: dict) -> None:
        temp_path = join_path(self._folder, f"_draft-{uuid4().hex}")
        write_new_file(self._spark, temp_path, json.dumps(entry).encode())
        move(self._spark, temp_path, self._entry(self.version + 1))
        self.version += 1

    def _entry(self, version: int) -> str:
        return join_path(self._folder, f"{version:012d}.json")
