from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstrata.operators import joins
from shopstrata.operators.scores import SCORES, quantile_scores, tile_scores
from shopstrata.operators.selection import key_range_expr, values_at_positions
from shopstrata.sources.tables import local_table
from tests.comparison import assert_same_rows, get_physical_plan

BUYER_DDL = "customer_id string, recency int, frequency bigint, monetary decimal(20,2), market int"


def random_buyers(size: int, market: int | None = None) -> list[tuple]:
    """Generate buyers with many ties: about half have one order, and a third have the same spend."""
    rng = random.Random(size)
    return [
        (
            f"{rng.getrandbits(48):x}",
            rng.randrange(1, 400),
            rng.choice([1, 1, 1, 2, 3, 10**10]),
            Decimal(rng.choice([2000, rng.randrange(-500, 500), rng.randrange(10**12)]))
            / 100,
            market,
        )
        for _ in range(size)
    ]


def test_tile_and_quantile_scores_differ_for_seven_customers(spark):
    recencies = [1, 2, 2, 3, 7, 9, 10]
    buyers_df = local_table(
        spark,
        [(f"C{i}", days, 1, Decimal(i), 0) for i, days in enumerate(recencies)],
        BUYER_DDL,
    )
    tile_rows, quantile_rows = (
        sorted(score_fn(buyers_df).collect())
        for score_fn in (tile_scores, quantile_scores)
    )
    assert [row.rfm_cell for row in tile_rows] == [
        "511",
        "311",
        "422",
        "222",
        "233",
        "144",
        "155",
    ]
    assert [row.rfm_cell for row in quantile_rows] == [
        "511",
        "511",
        "522",
        "333",
        "244",
        "155",
        "155",
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_tile_scores_match_ntile_across_group_sizes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = random_buyers(5000) + [
        row for size in range(1, 24) for row in random_buyers(size, size)
    ]
    buyers_df = local_table(spark, rows, BUYER_DDL)
    sort_cols = (F.desc("recency"), "frequency", "monetary")
    ntile_cols = (
        F.ntile(5).over(Window.partitionBy("market").orderBy(col, "customer_id"))
        for col in sort_cols
    )
    result_df = tile_scores(buyers_df, ["market"]).select("customer_id", *SCORES)
    assert_same_rows(
        result_df.collect(), buyers_df.select("customer_id", *ntile_cols).collect()
    )


@pytest.mark.parametrize("size", [2, 4, 13, 1003])
def test_quantile_scores_match_pandas_qcut(spark, size):
    scored_df = quantile_scores(local_table(spark, random_buyers(size), BUYER_DDL))
    result_pdf = scored_df.orderBy("customer_id").toPandas()
    assert list(result_pdf.r_score) == list(
        5 - pd.qcut(result_pdf.recency, 5, labels=False)
    )
    for score_col, metric_col in (("f_score", "frequency"), ("m_score", "monetary")):
        ranks = result_pdf[metric_col].astype(float).rank(method="first")
        assert list(result_pdf[score_col]) == list(1 + pd.qcut(ranks, 5, labels=False))


def test_tied_recencies_get_top_score_without_shuffle(spark):
    scored_df = quantile_scores(
        local_table(spark, [(name, 5, 1, Decimal(1), 0) for name in "ABCDE"], BUYER_DDL)
    )
    assert [row.rfm_cell for row in sorted(scored_df.collect())] == [
        "511",
        "522",
        "533",
        "544",
        "555",
    ]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_key_ranges_are_monotonic_and_balanced_without_shuffle(spark):
    df = spark.range(20_000).selectExpr("concat('C', id) AS customer_id")
    ranges_df = df.select("customer_id", key_range_expr(df, "customer_id"))
    ranges = [row.key_range for row in sorted(ranges_df.collect())]
    assert ranges == sorted(ranges) and max(Counter(ranges).values()) < len(ranges) / 3
    assert "Exchange" not in get_physical_plan(
        ranges_df
    ) and "from_json" not in get_physical_plan(ranges_df)


def test_values_at_positions_returns_each_value_with_sum_of_smaller_values(spark):
    rng = random.Random(3)
    values = sorted(
        rng.choice([0, rng.randint(-9, 9), rng.randint(-(10**15), 10**15)])
        for _ in range(300)
    )
    df = local_table(spark, [(value,) for value in values], "value long")
    result_df = values_at_positions(
        df, [], "sequence(1L, population)", few_groups=True
    ).orderBy("position")
    expected = [
        (value, sum(values[: values.index(value)]), sum(values)) for value in values
    ]
    assert result_df.select("value", "sum_before", "grand_total").collect() == expected
