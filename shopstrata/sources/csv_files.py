"""Readers and writers for CSV files with a header, configured so that every value round-trips exactly."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from shopstrata.sources.layouts import Layout

_RFC_4180 = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Use a null sentinel that never occurs in the data, so only unquoted empty fields become null.
    "nullValue": uuid4().hex,
    # Without this option, the parser drops NUL characters from fields that contain a quote.
    "charToEscapeQuoteEscaping": '"',
}
_LINE_END = "\n"


def csv_writer(df: DataFrame, headers: Sequence[str]) -> DataFrameWriter:
    """Return a CSV writer that writes one file per partition, with nulls as empty fields and empty strings as ``""``."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns)).toDF(
        *headers
    )
    return string_df.write.format("csv").options(**_RFC_4180, lineSep=_LINE_END)


def read_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read trusted CSV files with one record per line, renaming and casting columns to match ``layout``.

    A header mismatch fails the job.
    """
    return _typed_csv(spark.read, path, layout)


def read_written_csv(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read :func:`csv_writer` output. Fields may contain line breaks, so each part file is read by a single task."""
    return _typed_csv(
        spark.read.options(multiLine=True, lineSep=_LINE_END), path, layout
    )


def stream_csv(
    spark: SparkSession, path: str, layout: Layout, options: dict[str, str]
) -> DataFrame:
    """Read CSV files as a stream, with the same parsing as :func:`read_csv`."""
    return _typed_csv(spark.readStream.options(**options), path, layout)


def _typed_csv(
    reader: DataFrameReader | DataStreamReader, path: str, layout: Layout
) -> DataFrame:
    string_schema = StructType(
        [StructField(header, StringType()) for header in layout.titles]
    )
    raw_df = (
        reader.schema(string_schema)
        .options(**_RFC_4180, **_STRICT_READ_OPTIONS)
        .csv(path)
    )
    columns = (
        F.col(header).cast(field.type).alias(field.name)
        for header, field in zip(layout.titles, layout.fields)
    )
    return raw_df.select(*columns)


def with_file_details(text_df: DataFrame) -> DataFrame:
    """Add file metadata to each line of a text source: the path relative to the table directory and the block offset.

    ``received_at`` is the file's modification time in UTC.
    """
    return text_df.selectExpr(
        "url_decode(replace(regexp_replace(_metadata.file_path, '^(.*_lines[.]csv|.*)/', ''), '+', '%2B')) file_name",
        "_metadata.file_block_start AS block_start",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        " + make_dt_interval(0, 0, 0, unix_micros(_metadata.file_modification_time) * 0.000001) AS received_at",
        "value AS line",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_number`` and a global ``line_id`` to the output of :func:`with_file_details`.

    Each task's file block is numbered independently and offset by the line count of the preceding blocks, so the
    numbers do not depend on how the file is split. IDs increment from a 62-bit hash of the file's name and content.
    """
    block_keys = ["file_name", "block_start"]
    file_window = Window.partitionBy("file_name")
    content_hash = F.sum(F.xxhash64("line").cast("decimal(28,0)")).alias("content")
    block_stats = lines.groupBy(*block_keys).agg(
        F.count("*").alias("count"), content_hash
    )
    offsets = block_stats.select(
        *block_keys,
        (
            F.sum("count").over(file_window.orderBy("block_start")) - F.col("count")
        ).alias("lines_before"),
        F.shiftrightunsigned(
            F.xxhash64("file_name", F.sum("content").over(file_window)), 2
        ).alias("ids_before"),
    )
    return (
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .withColumn(
            "in_block",
            F.row_number().over(Window.partitionBy(*block_keys).orderBy("read_order")),
        )
        .join(offsets, block_keys)
        .withColumn("line_number", F.col("lines_before") + F.col("in_block"))
        .selectExpr(
            "ids_before + line_number AS line_id",
            "file_name",
            "received_at",
            "line",
            "line_number",
        )
    )
