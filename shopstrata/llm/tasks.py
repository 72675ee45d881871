"""Helpers for running vectorized code in Spark tasks on size-bounded slices of Arrow data."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.sources import files
from shopstrata.sources.scratch import shared_folder

# Working memory is a few dozen times the slice size. A longer text gets its own slice and is never split.
SLICE_BYTES = 1 << 20
# Per-row overhead added to each text's length, so that slices of very short texts also have a bounded row count.
ROW_BYTES = 512
# Lower Spark's default of 64 MB per Arrow batch, since each task holds several copies off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Mapping[str, object]


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``target_bytes`` each."""
    sizes = (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], target_bytes)
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of non-null texts, giving one ``return_type`` value per text."""
    _prepare_session(spark)

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return F.arrow_udf(run, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields arrays keyed by column name. Missing columns are null."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), arrow_schema)

    return (
        df.repartition(task_count(df.sparkSession), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(run, schema)
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages. An explicit count stops AQE coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    num_rows = max(map(len, columns.values()), default=0)
    null_columns = {
        field.name: pa.nulls(num_rows, field.type)
        for field in schema
        if field.name not in columns
    }
    return pa.Table.from_pydict({**columns, **null_columns}, schema)


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors. If it runs from an archive, ``--py-files`` has already done so."""
    package_dir = Path(__file__).parent.parent
    shipped = _shipped_packages(spark.sparkContext)
    if package_dir in shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = files.PrivateFolder(spark, shared_folder(spark), package_dir.name)
    folder.remove_at_exit()
    path = files.qualify_path(
        spark, files.join_path(folder.path, f"{Path(folder.path).name}.zip")
    )
    files.write_new_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    shipped.add(package_dir)


@cache
def _shipped_packages(context: SparkContext) -> set[Path]:
    return set()
