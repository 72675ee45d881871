from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from shopstrata import cli
from shopstrata.catalog import JOBS
from tests.comparison import assert_same_rows, run_sql_definition


def test_help_and_readme_list_every_job():
    for text in (
        cli.build_parser().format_help(),
        (Path(__file__).parent.parent / "README.md").read_text("utf-8"),
    ):
        assert [name for name in JOBS if name not in text] == []


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("at_risk_outreach --min-spend 99.95", "min_spend", Decimal("99.95")),
        ("at_risk_outreach", "limit", 50),
        ("kmeans_choose_k --cluster-counts 3 5", "cluster_counts", [3, 5]),
        ("rfm_monthly_backfill --replace", "replace", True),
        ("measures_by_any_slice --date-from 2024-01-01", "date_from", "2024-01-01"),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, option, value):
    assert (
        getattr(
            cli.build_parser().parse_args([*arguments.split(), "--data-dir", "shop"]),
            option,
        )
        == value
    )


def test_saves_result_to_output_dir(spark, odd_shop, tmp_path):
    io_args = [
        "--data-dir",
        odd_shop,
        "--output-dir",
        str(tmp_path),
        "--save",
        "parquet",
    ]
    query_args = [
        "--measures",
        "total_orders",
        "--by",
        "year_number",
        "--where",
        '{"category": "Toys"}',
    ]
    assert cli.main(["measures_by_any_slice", *io_args, *query_args]) == 0
    expected = (
        run_sql_definition("valid_orders", odd_shop)
        .filter("category = 'Toys'")
        .aggregate("year(order_day), count(*)")
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/results/measures_by_any_slice").collect(),
        expected.fetchall(),
    )


def test_missing_input_prints_error_and_returns_exit_code_one(spark, tmp_path, capsys):
    assert cli.main(["segment_customers", "--data-dir", str(tmp_path)]) == 1
    assert "raw_transactions is missing" in capsys.readouterr().err


def test_save_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["cohort_retention", "--data-dir", "shop", "--save", "csv"])
    assert "--output-dir is needed" in capsys.readouterr().err
