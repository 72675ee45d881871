from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from shopstrata.errors import SettingsError
from shopstrata.functions.numbers import ratio
from shopstrata.operators.measures import (
    Aggregate,
    Filters,
    Formula,
    AggregateScope,
    evaluate,
)
from shopstrata.plans import dashboards
from shopstrata.sources.layouts import SEGMENTED_CUSTOMERS, TRANSACTIONS
from shopstrata.sources.tables import local_table
from tests import shops
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
)

ORDERS = [
    shops.make_order("T1", "A", "2024-01-05", "10.00", "Books"),
    shops.make_order("T2", "A", "2024-01-31", "30.00", "Toys"),
    shops.make_order("T3", "B", "2024-02-29", "60.00", "Books", items=4),
    shops.make_order("T4", "UNKNOWN", "2024-04-01", "5.00", "Books"),
]
CUSTOMERS = [
    ("A", "Arland", 62, 2, Decimal(40)),
    ("B", "Borvia", 33, 1, Decimal(60)),
    ("C", "Cale", 10, 0, Decimal(0)),
]
CUSTOMER_DDL = "customer_id string, country string, recency_days int, frequency_orders int, monetary_spend decimal(9,2)"


@pytest.fixture
def measure(spark):
    orders_df = local_table(spark, ORDERS, TRANSACTIONS.schema)
    customers_df = local_table(spark, CUSTOMERS, CUSTOMER_DDL)
    return partial(evaluate, orders_df, customers_df)


def test_all_ten_measures_for_one_month(measure):
    (row,) = measure(filters=Filters({"month_label": "2024-02"})).collect()
    assert row.asDict() == {
        "total_spend": 60,
        "total_orders": 1,
        "active_customers": 1,
        "avg_order_value": 60,
        "avg_recency_days": 35,
        "avg_frequency": 1,
        "avg_customer_spend": 100 / 3,
        "revenue_share": 1,
        "customer_share": 1,
        "mom_growth": 0.5,
    }


def test_customer_filters_apply_to_orders_but_not_share_denominators(measure):
    result = measure(
        ["total_spend", "revenue_share", "customer_share"],
        filters=Filters({"country": "Arland"}),
    )
    assert result.collect() == [(40, 0.4, 1 / 3)]


def test_grouping_by_order_attribute_does_not_affect_customer_measures(measure):
    result = measure(["active_customers", "avg_recency_days"], ["category"])
    assert_same_rows(result.collect(), [("Books", 3, 35.0), ("Toys", 1, 35.0)])


def test_groups_without_orders_or_without_customers_have_nulls(measure):
    result = measure(
        ["total_orders", "customers"], ["country"], Filters({"country": ["Cale", None]})
    )
    assert_same_rows(result.collect(), [("Cale", None, 1), (None, 1, None)])


def test_filter_with_no_matches_returns_one_row(measure):
    result = measure(
        ["total_spend", "total_orders", "avg_order_value"],
        filters=Filters(date_from="2030-01-01"),
    )
    assert result.collect() == [(None, None, 0)]


def test_mom_growth_includes_empty_months_and_reads_previous_month_outside_date_filter(
    measure,
):
    result = measure(
        ["mom_growth"],
        ["month_number"],
        Filters(date_from=date(2024, 2, 1), date_to=date(2024, 4, 30)),
    )
    assert sorted(result.collect()) == [(2, 0.5), (3, -1), (4, 0)]


def test_partial_month_is_compared_with_same_days_of_previous_month(measure):
    result = measure(
        ["previous_spend"],
        filters=Filters(date_from="2024-02-01", date_to="2024-02-15"),
    )
    assert result.collect() == [(10,)]


@pytest.mark.parametrize("day", ["order_day", "transaction_date"])
def test_previous_period_matches_grouping_grain_at_month_end(spark, day):
    spend_by_day = {
        "01-28": 100,
        "01-30": 7,
        "01-31": 9,
        "02-28": 84,
        "03-30": 50,
        "03-31": 11,
        "04-30": 36,
    }
    rows = [
        shops.make_order(month_day, "A", f"2025-{month_day} 12:00", str(value))
        for month_day, value in spend_by_day.items()
    ]
    measure = partial(
        evaluate,
        local_table(spark, rows, TRANSACTIONS.schema),
        local_table(spark, [], CUSTOMER_DDL),
    )
    measures_by_day = {
        row[0]: row[1:]
        for row in measure(["previous_spend", "mom_growth"], [day]).collect()
    }
    assert (measures_by_day[date(2025, 2, 28)], measures_by_day[date(2025, 4, 30)]) == (
        (100, -0.16),
        (50, -0.28),
    )
    assert sorted(measure(["previous_spend"], ["month_number"]).collect()) == [
        (1, None),
        (2, 116),
        (3, 84),
        (4, 61),
    ]


def test_all_star_schema_columns_support_grouping_and_filtering(spark, odd_shop):
    columns = [
        *SEGMENTED_CUSTOMERS.columns,
        *(name for name in TRANSACTIONS.columns if name != "customer_id"),
    ]
    rows = dashboards.measures_by_any_slice(
        spark, odd_shop, ["total_orders"], columns
    ).collect()
    assert sum(row.total_orders for row in rows) == len(
        run_sql_definition("valid_orders", odd_shop)
    )
    rfm_cells = dict(
        run_sql_definition("rfm_quantile_scores", odd_shop)
        .select("customer_id, rfm_cell")
        .fetchall()
    )
    assert all(row.rfm_cell == rfm_cells.get(row.customer_id) for row in rows)

    sample_row = next(row for row in rows if None not in row)
    filters = dict(zip(columns, sample_row))
    assert (
        dashboards.measures_by_any_slice(
            spark, odd_shop, ["total_spend"], [], filters
        ).first()[0]
        == sample_row.order_value
    )


def test_single_day_query_pushes_down_filters_and_skips_customer_table(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    shops.append_rows(tmp_path, "raw_transactions", ORDERS + ORDERS)
    filters = {"order_day": "2024-01-31", "category": "Toys"}
    result = dashboards.measures_by_any_slice(
        spark, str(tmp_path), ["total_spend"], [], filters
    )
    assert result.collect() == [(30,)]
    for pushed_filter in (
        "GreaterThanOrEqual(transaction_date,2024-01-31T00:00)",
        "EqualTo(category,Toys)",
    ):
        assert pushed_filter in get_physical_plan(result)


def test_custom_measures_can_reference_other_measures(measure):
    custom = {
        "items": Aggregate(AggregateScope.ORDERS, "sum(items_count)"),
        "price": Formula(ratio, ("total_spend", "items")),
    }
    assert measure(["price"], custom=custom).collect() == [(15,)]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"names": ["profit"]}, "no measure profit"),
        ({"by": ["colour"]}, "colour"),
        (
            {
                "names": ["loop"],
                "custom": {"loop": Formula(ratio, ("loop", "total_orders"))},
            },
            "in terms of itself",
        ),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(measure, arguments, message):
    with pytest.raises(SettingsError, match=message):
        measure(**arguments)


def test_mom_growth_is_minus_one_for_empty_month_and_zero_for_next(spark, tmp_path):
    result = dashboards.mom_spend_growth(
        spark, shops.write_shop(tmp_path, raw_transactions=ORDERS)
    )
    assert [row[1:] for row in sorted(result.collect())] == [
        (40, None, 0),
        (60, 40, 0.5),
        (None, 60, -1),
        (5, None, 0),
    ]


def test_refresh_overwrites_stored_measures(spark, sample_shop, odd_shop, tmp_path):
    for data_dir in (sample_shop, odd_shop):
        dashboards.dashboard_order_measures(spark, data_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "order_measures"))
    assert_matches_definition(stored_df, "dashboard_order_measures", odd_shop)
