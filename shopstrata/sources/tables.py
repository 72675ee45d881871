"""Read a shop's input tables and write a job's output tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.errors import MissingInputError, SettingsError
from shopstrata.sources import csv_files, files, layouts
from shopstrata.sources.scratch import scratch_path

INPUT_LAYOUTS = {
    "raw_transactions": layouts.TRANSACTIONS,
    "dim_customers": layouts.CUSTOMERS,
    "transaction_csv_lines": layouts.DELIVERED_LINES,
    "customer_csv_lines": layouts.DELIVERED_LINES,
    "segment_centres": layouts.SEGMENT_CENTRES,
    "report_filters": layouts.DASHBOARD_VIEWS,
}

# Output tables consist mostly of IDs, names and timestamps, which Spark's default codec compresses poorly.
OUTPUT_CODEC = "zstd"


@dataclass(frozen=True)
class ShopTables:
    """The input tables in one folder. Each is a file or folder named ``<table>.parquet`` or ``<table>.csv``.

    For the two tables of delivered lines, the CSV input is the raw delivered files.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("raw_transactions")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("dim_customers")

    @cached_property
    def transaction_lines(self) -> DataFrame:
        return self.read("transaction_csv_lines")

    @cached_property
    def customer_lines(self) -> DataFrame:
        return self.read("customer_csv_lines")

    @cached_property
    def centres(self) -> DataFrame:
        return self.read("segment_centres")

    @cached_property
    def views(self) -> DataFrame:
        return self.read("report_filters")

    def path(self, table: str) -> str:
        candidates = [
            files.join_path(self.data_dir, f"{table}.{suffix}")
            for suffix in ("parquet", "csv")
        ]
        for path in candidates:
            if files.exists(self.spark, path):
                return path
        raise MissingInputError(
            f"The input table {table} is missing: expected {' or '.join(candidates)}."
        )

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        layout = INPUT_LAYOUTS[table]
        if path.endswith(".parquet"):
            return self._read_parquet(path, layout)
        if layout is layouts.DELIVERED_LINES:
            return csv_files.number_lines(
                csv_files.with_file_details(self.spark.read.text(path))
            )
        return csv_files.read_csv(self.spark, path, layout)

    def _read_parquet(self, path: str, layout: layouts.Layout) -> DataFrame:
        """Read a Parquet table with its declared schema, failing if any column is missing.

        Spark would otherwise fill missing columns with nulls, making the input look like a shop with no orders.
        """
        file_columns = {name.lower() for name in self.spark.read.parquet(path).columns}
        if missing := [name for name in layout.columns if name not in file_columns]:
            raise MissingInputError(f"{path} lacks the columns {', '.join(missing)}.")
        return (
            self.spark.read.schema(layout.schema).parquet(path).select(*layout.columns)
        )


class OutputFolder:
    """A job's output folder. If none is given, results go to scratch space and last for this run only.

    A job only overwrites its own tables and fails if a target path contains other files. Each table is written to a
    staging path and swapped in once complete, so a failed run loses no data. The previous version is kept under
    ``_replaced``, where it can be used for rollback or deleted.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = (
            files.qualify_path(spark, output_dir)
            if output_dir
            else scratch_path(spark, "output")
        )

    def path(self, table: str) -> str:
        return files.join_path(self.folder, table)

    def read(self, layout: layouts.Layout) -> DataFrame:
        return (
            self.spark.read.schema(layout.schema)
            .parquet(self.path(layout.name))
            .select(*layout.columns)
        )

    def read_csv(self, layout: layouts.Layout) -> DataFrame:
        return csv_files.read_written_csv(
            self.spark, self.path(f"{layout.name}.csv"), layout
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table with ``df`` and return the written table."""
        with self._draft(table) as staging_path:
            df.write.partitionBy(*partition_by).parquet(
                staging_path, compression=OUTPUT_CODEC
            )
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def replace_checked(
        self,
        table: str,
        quarantine_table: str,
        df: DataFrame,
        *,
        partition_by: str,
        sort_by: str,
    ) -> DataFrame:
        """Write valid rows to ``table`` and invalid rows to ``quarantine_table`` in a single pass.

        A row is valid if its ``reason`` is null. Quarantined rows are partitioned by reason.
        """
        valid_schema = df.drop("reason").schema
        with self._draft(quarantine_table) as quarantine_path, self._draft(
            table
        ) as valid_path:
            tagged_df = df.withColumn("reason", F.coalesce("reason", F.lit("none")))
            sorted_df = tagged_df.sortWithinPartitions("reason", partition_by, sort_by)
            sorted_df.write.partitionBy("reason", partition_by).parquet(
                quarantine_path, compression=OUTPUT_CODEC
            )
            if files.exists(
                self.spark, files.join_path(quarantine_path, "reason=none")
            ):
                files.move(
                    self.spark,
                    files.join_path(quarantine_path, "reason=none"),
                    valid_path,
                )
            else:
                local_table(self.spark, [], valid_schema).write.parquet(valid_path)
            if not files.list_sizes(self.spark, quarantine_path):
                local_table(self.spark, [], df.schema).write.mode("append").parquet(
                    quarantine_path
                )
        return self.spark.read.schema(valid_schema).parquet(self.path(table))

    def replace_partitions(self, layout: layouts.Layout, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, in a table partitioned by its key.

        With dynamic partition overwrite, Spark itself stages the new files before replacing the old partitions.
        """
        self._require_own(layout.name)
        writer = df.write.partitionBy(layout.key).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(layout.name))

    def replace_csv(
        self, table: str, df: DataFrame, headers: Sequence[str] = ()
    ) -> None:
        """Overwrite ``<table>.csv``, a folder of CSV files with header rows, with ``df``."""
        with self._draft(f"{table}.csv") as staging_path:
            csv_files.csv_writer(df, headers or df.columns).save(staging_path)

    @contextmanager
    def _draft(self, table: str) -> Iterator[str]:
        """Yield a staging path whose contents replace the table if the block succeeds."""
        self._require_own(table)
        staging_folder = files.PrivateFolder(self.spark, self.folder, "_draft")
        try:
            yield files.join_path(staging_folder.path, "table")
            if files.exists(self.spark, self.path(table)):
                backup_path = files.join_path(
                    self.folder,
                    "_replaced",
                    table,
                    f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
                )
                files.move(self.spark, self.path(table), backup_path)
            files.move(
                self.spark,
                files.join_path(staging_folder.path, "table"),
                self.path(table),
            )
        finally:
            staging_folder.remove()

    def _require_own(self, table: str) -> None:
        if not files.holds_only_spark_output(self.spark, path := self.path(table)):
            raise SettingsError(
                f"{path} holds files that no job has written. Choose another output folder."
            )


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from Python values, such as model parameters, that needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
