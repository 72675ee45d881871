"""End-to-end pipeline: validate the raw input, segment customers, load the star schema and write five reports.

Each stage reads the output of earlier stages and is recorded in a journal on completion. A rerun on the same input
files skips completed stages; all stages rerun if an input file changes or ``redo`` is set. The two star schema tables
are then registered as views in the session, and also in ``database`` if provided. The reports read only those two
tables, and ``load_reconciliation`` accounts for the segmented customers and orders missing from them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.concurrency import run_together
from shopstrata.operators import cohorts, parsing, reports, rfm, star_schema
from shopstrata.operators.orders import (
    repartition_by_buyer,
    complete_rows,
    order_totals,
    deduplicate_with_counts,
)
from shopstrata.operators.scores import tile_scores
from shopstrata.plans import warehouse
from shopstrata.plans.segmentation import write_segmentation
from shopstrata.sources import files
from shopstrata.sources.layouts import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    DELIVERED_LINES,
    SEGMENTED_CUSTOMERS,
    TRANSACTION_FACTS,
    TRANSACTIONS,
    Layout,
)
from shopstrata.sources.scratch import scratch_scope, materialize
from shopstrata.sources.tables import OutputFolder, ShopTables

log = logging.getLogger(__name__)

# The standard reports, each a function of the fact table and the customer dimension.
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "best_customers": lambda facts, _: reports.best_customers(
        tile_scores(rfm.buyer_metrics(order_totals(facts)))
    ),
    "segment_profiles": lambda _, dimension: reports.segment_profiles(dimension),
    "cohort_retention": cohorts.retention,
    "category_affinity": lambda facts, dim: reports.segment_top_categories(
        order_totals(facts, "category"), dim
    ),
    "at_risk_outreach": lambda _, dimension: reports.outreach_list(
        dimension, contacts=dimension
    ),
}


def segment_and_report_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    redo: bool = False,
) -> DataFrame:
    """Run the pipeline on delivered CSV files, quarantining invalid lines, and return the segmented customers."""
    shop = ShopTables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    inputs = {
        shop.path("customer_csv_lines"): lambda: _ingest_delivery(
            shop.customer_lines, CUSTOMERS, output
        ),
        shop.path("transaction_csv_lines"): lambda: _ingest_delivery(
            shop.transaction_lines, TRANSACTIONS, output
        ),
    }
    _run_stages(output, inputs, redo)
    warehouse.register_star_schema(output, database)
    return output.read(SEGMENTED_CUSTOMERS)


def segment_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    redo: bool = False,
) -> DataFrame:
    """Run the pipeline on the customer and order exports only, and return the profiles of the fitted segments.

    The profiles cover every segmented customer, including those rejected by the dimension load.
    """
    shop = ShopTables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    inputs = {
        shop.path("dim_customers"): lambda: output.replace(
            CUSTOMERS.name, shop.customers
        ),
        shop.path("raw_transactions"): lambda: _ingest_export(
            shop.transactions, output
        ),
    }
    _run_stages(output, inputs, redo)
    warehouse.register_star_schema(output, database)
    return reports.segment_profiles(output.read(SEGMENTED_CUSTOMERS))


def _run_stages(
    output: OutputFolder, inputs: dict[str, Callable[[], object]], redo: bool
) -> None:
    """Run pending stages. ``inputs`` maps each input path to the step that ingests it as customers or transactions."""
    stages = {
        "read": lambda: run_together(output.spark, *inputs.values()),
        "segment": lambda: _segment(output),
        "load_dimension": lambda: warehouse.import_dimension(output),
        "load_facts": lambda: _load_facts(output),
        "report": lambda: _write_reports(output),
    }
    journal = files.Journal(output.spark, output.path("_stages"))
    fingerprint = files.fingerprint(output.spark, *inputs)
    if redo or journal.latest().get("inputs") != fingerprint:
        journal.record({"inputs": fingerprint, "finished": []})
    progress = journal.latest()
    for stage_name, run_stage in stages.items():
        if stage_name not in progress["finished"]:
            log.info("Starting stage %s", stage_name)
            with scratch_scope(output.spark):
                run_stage()
            progress["finished"].append(stage_name)
            journal.record(progress)


def _ingest_export(transactions: DataFrame, output: OutputFolder) -> None:
    """Write deduplicated orders partitioned by buyer, so later stages shuffle about one row per buyer, not per order."""
    deduplicated = deduplicate_with_counts(repartition_by_buyer(transactions))
    output.replace(
        TRANSACTIONS.name,
        deduplicated.sortWithinPartitions("customer_id", "transaction_id"),
    )


def _ingest_delivery(lines: DataFrame, layout: Layout, output: OutputFolder) -> None:
    is_ok = F.col("status") == parsing.OK
    parsed = materialize(
        parsing.parse_lines(lines, layout).withColumn(
            "line", F.when(~is_ok, F.col("line"))
        ),
        "lines",
    )
    rejected = parsed.where(~is_ok).select(
        *DELIVERED_LINES.columns, F.col("status").alias("reason")
    )
    output.replace(f"quarantined_lines/{layout.name}", rejected)
    latest_records = parsing.latest_versions(
        parsing.as_versions(parsed.where(is_ok), layout), layout
    )
    output.replace(
        layout.name,
        latest_records.select(*layout.columns, F.col("versions").alias("copies")),
    )


def _segment(output: OutputFolder) -> None:
    write_segmentation(
        order_totals(complete_rows(output.read(TRANSACTIONS))),
        output.read(CUSTOMERS),
        output,
    )


def _load_facts(output: OutputFolder) -> None:
    transactions = output.spark.read.parquet(output.path(TRANSACTIONS.name))
    buyers = transactions.select("customer_id").distinct()
    unmatched_buyers = buyers.join(
        output.read(CUSTOMER_DIMENSION), "customer_id", "left_anti"
    )
    warehouse.write_facts(output, transactions, unmatched_buyers)


def _write_reports(output: OutputFolder) -> None:
    def write_report(name: str) -> None:
        report = REPORTS[name](
            output.read(TRANSACTION_FACTS), output.read(CUSTOMER_DIMENSION)
        )
        output.replace(f"reports/{name}", report)

    def write_reconciliation() -> None:
        tables = map(
            output.read, (SEGMENTED_CUSTOMERS, CUSTOMER_DIMENSION, TRANSACTION_FACTS)
        )
        quarantined = output.spark.read.parquet(output.path("quarantined_transactions"))
        output.replace(
            "load_reconciliation", star_schema.reconcile_load(*tables, quarantined)
        )

    run_together(
        output.spark,
        write_reconciliation,
        *(partial(write_report, name) for name in REPORTS),
    )
