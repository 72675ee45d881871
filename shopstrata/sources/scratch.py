"""Intermediate tables in the cluster's shared checkpoint folder.

A result that several steps read is written once as Parquet. Unlike a cache, it outlives any executor, each reader
scans only its own columns, and Spark knows its size when it chooses a join strategy.

A run works in a folder of its own inside the checkpoint folder, which is removed when the application ends.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopstrata.errors import SettingsError
from shopstrata.sources.files import PrivateFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, PrivateFolder] = {}
_scope_folder: ContextVar[PrivateFolder | None] = ContextVar(
    "scope_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a single-machine session may leave it unset."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise SettingsError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write."
        )
    return _single_machine_folder()


@cache
def _single_machine_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shopstrata-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def _run_folder(spark: SparkSession) -> PrivateFolder:
    parent = shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = folder = PrivateFolder(spark, parent, "shopstrata")
        folder.remove_at_exit()
    return _run_folders[parent]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside this run's own part of the shared folder."""
    folder = _scope_folder.get() or _run_folder(spark)
    return join_path(folder.path, f"{purpose}-{uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the scratch space of the block when it ends, so that a stream or a long session does not pile it up.

    DataFrames made inside the block may depend on that space, so they have to be written or collected there too.
    """
    folder = PrivateFolder(spark, _run_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, purpose: str, **options) -> DataFrame:
    """Compute the rows now and return them as a table without lineage. ``options`` go to the Parquet writer."""
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, purpose), **options
    )


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame stage its result, and free the scratch space that it used on the way there."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        path = scratch_path(rows.sparkSession, operator.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            return _write_and_read_back(operator(rows, *arguments, **options), path)

    return run


def _write_and_read_back(rows: DataFrame, path: str, **options) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
