"""Read input tables as streams and commit one micro-batch at a time."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from shopstrata.incremental.store import TableStore
from shopstrata.sources import csv_files, files
from shopstrata.sources.layouts import DELIVERED_LINES
from shopstrata.sources.tables import INPUT_LAYOUTS, ShopTables

# Cap the input size per micro-batch to limit the work lost if a job stops while processing a backlog.
MAX_BATCH_BYTES_KEY = "spark.shopstrata.stream.maxBytesPerBatch"
DEFAULT_MAX_BATCH_BYTES = 512 * 1024**3


def read_stream(shop: ShopTables, table: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    spark = shop.spark
    path = shop.path(table)
    layout = INPUT_LAYOUTS[table]
    options = {
        "maxBytesPerTrigger": spark.conf.get(
            MAX_BATCH_BYTES_KEY, str(DEFAULT_MAX_BATCH_BYTES)
        ),
        # By default, the file source ignores files more than a week older than the newest file it has seen.
        "maxFileAge": "36500d",
    }
    # The file source requires a folder or a glob, so turn a single file's path into a glob matching only that file.
    source = path if files.is_folder(spark, path) else re.sub(r".$", r"[\g<0>]", path)
    if path.endswith(".parquet"):
        return spark.readStream.schema(layout.schema).options(**options).parquet(source)
    if layout is DELIVERED_LINES:
        return csv_files.with_file_details(
            spark.readStream.options(**options).text(source)
        )
    return csv_files.stream_csv(spark, source, layout, options)


def to_delivered_lines(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Convert a micro-batch to the ``DELIVERED_LINES`` schema, assigning IDs to lines read directly from CSV files."""
    return (
        batch.select(*DELIVERED_LINES.columns)
        if "line_id" in stream.columns
        else csv_files.number_lines(batch)
    )


def run(
    stream: DataFrame,
    store: TableStore,
    batch_fn: Callable[[DataFrame], object],
    interval: str | None,
) -> None:
    """Call ``batch_fn`` on each micro-batch in a store transaction until the input is exhausted or the query stops."""

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        with store.transaction():
            batch_fn(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", files.join_path(store.folder, "_stream")
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
