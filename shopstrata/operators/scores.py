"""Compute RFM scores from 1 to 5 by ntile or by quantile. The two methods agree only approximately.

A global ``ntile`` would sort all customers in a single partition, once per metric. Instead, the last customer of each
of the four lower quintiles is found by counting (see :mod:`shopstrata.operators.selection`) and used as a cut point.
Counting takes several scans, so the metrics should be materialized, as those from :mod:`shopstrata.operators.rfm` are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.numbers import to_cents
from shopstrata.operators.joins import join_group_summary, fits_broadcast
from shopstrata.operators.rfm import METRICS
from shopstrata.operators.selection import KEY_RANGE, key_range_expr, rows_at_positions

SCORES = ("r_score", "f_score", "m_score")

_SORT_KEYS = tuple(f"{name}_key" for name in METRICS)
_LOWER_GROUPS = (1, 2, 3, 4)
_NUM_CUT_POINTS = len(_LOWER_GROUPS)
# The last position of each lower quintile. Seven rows split 2-2-1-1-1 by ntile, but 2-1-1-1-2 by percentile.
_TILE_ENDS = [
    f"{group} * (population div 5) + least({group}, population % 5)"
    for group in _LOWER_GROUPS
]
_PERCENTILE_ENDS = [f"{group} * (population - 1) div 5 + 1" for group in _LOWER_GROUPS]


def tile_scores(buyers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign scores equivalent to ``ntile(5)`` within each ``by`` group, breaking ties by customer id.

    An existing ``key_range`` column over the customer id is reused.
    """
    with_cuts = _with_cut_points(buyers, -F.col("recency"), _TILE_ENDS, by)
    return _with_scores(
        with_cuts,
        buyers.columns,
        [f"1 + {_bucket_index_sql(key)}" for key in _SORT_KEYS],
    )


def quantile_scores(customers: DataFrame) -> DataFrame:
    """Assign scores using the 20th to 80th percentiles: by value for recency, by rank for frequency and monetary.

    Equal recencies therefore share a score. No customer lies between an interpolated percentile and the value just
    below it, so comparing with that value is equivalent and avoids floating-point arithmetic.
    """
    with_cuts = _with_cut_points(customers, F.col("recency"), _PERCENTILE_ENDS, ())
    recency_key, *other_keys = _SORT_KEYS
    scores = [
        f"5 - {_bucket_index_sql(recency_key, split_ties=False)}",
        *(f"1 + {_bucket_index_sql(key)}" for key in other_keys),
    ]
    return _with_scores(with_cuts, customers.columns, scores)


def _with_cut_points(
    df: DataFrame, recency_key: Column, positions: list[str], by: Sequence[str]
) -> DataFrame:
    """Add each row's three sort keys and its group's ``cuts``: the four customers at ``positions`` for each metric."""
    key_range = (
        KEY_RANGE if KEY_RANGE in df.columns else key_range_expr(df, "customer_id")
    )
    keyed = df.withColumns(
        dict(zip(_SORT_KEYS, (recency_key, F.col("frequency"), to_cents("monetary"))))
    )
    values = keyed.select(
        *by, key_range, "customer_id", F.array(*_SORT_KEYS).alias("values")
    )
    values = values.select("*", F.posexplode("values").alias("metric", "value")).drop(
        "values"
    )
    can_broadcast = not by or fits_broadcast(
        df.select(*by).distinct(), copies=len(METRICS) * _NUM_CUT_POINTS
    )
    cuts = rows_at_positions(
        values,
        [*by, "metric"],
        f"array({', '.join(positions)})",
        "customer_id",
        few_groups=can_broadcast,
    )
    sorted_cuts = F.sort_array(
        F.collect_list(F.struct("metric", "slot", "value", "customer_id"))
    )
    return join_group_summary(
        keyed, cuts.groupBy(*by).agg(sorted_cuts.alias("cuts")), by
    )


def _bucket_index_sql(sort_key: str, split_ties: bool = True) -> str:
    """Build SQL for a row's zero-based bucket index: the number of the metric's cut points that sort before it."""
    comparisons = []
    for index in range(_NUM_CUT_POINTS):
        cut_point = f"cuts[{_SORT_KEYS.index(sort_key) * _NUM_CUT_POINTS + index}]"
        tiebreaker = f"customer_id > {cut_point}.customer_id" if split_ties else "false"
        comparisons.append(
            f"int(if({sort_key} = {cut_point}.value, {tiebreaker}, {sort_key} > {cut_point}.value))"
        )
    return f"({' + '.join(comparisons)})"


def _with_scores(
    df: DataFrame, keep_columns: list[str], score_exprs: list[str]
) -> DataFrame:
    scored = df.select(
        *keep_columns,
        *(F.expr(expr).alias(name) for name, expr in zip(SCORES, score_exprs)),
    )
    return scored.selectExpr(
        "*",
        "concat(r_score, f_score, m_score) AS rfm_cell",
        "r_score + f_score + m_score AS rfm_score",
    )


def approximate_edges(buyers: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return one row with four approximate quintile edges per metric, computed in a single pass.

    The relative rank error is at most ``1 / accuracy``.
    """
    quintiles = [group / 5 for group in _LOWER_GROUPS]
    return buyers.agg(
        *(
            F.percentile_approx(name, quintiles, accuracy).alias(f"{name}_edges")
            for name in METRICS
        )
    )


def scores_from_edges(buyers: DataFrame, edges: DataFrame) -> DataFrame:
    """Score any buyers against :func:`approximate_edges`. Equal metrics get equal scores."""
    recency, frequency, monetary = (
        " + ".join(
            f"int({name} > {name}_edges[{index}])" for index in range(_NUM_CUT_POINTS)
        )
        for name in METRICS
    )
    scored = join_group_summary(buyers, edges).selectExpr(
        "*",
        f"5 - ({recency}) AS r_score",
        f"1 + {frequency} AS f_score",
        f"1 + {monetary} AS m_score",
    )
    return scored.drop(*edges.columns)


def compare_scores(tile_scored: DataFrame, quantile_scored: DataFrame) -> DataFrame:
    """Count customers per metric and pair of scores. Customers scored by only one method have null for the other."""
    tiles = tile_scored.select("customer_id", F.array(*SCORES).alias("tiles"))
    quantiles = quantile_scored.select(
        "customer_id", F.array(*SCORES).alias("quantiles")
    )
    stack_args = ", ".join(
        f"'{name}', tiles[{index}], quantiles[{index}]"
        for index, name in enumerate(METRICS)
    )
    return (
        tiles.join(quantiles, "customer_id", "full")
        .selectExpr(f"stack(3, {stack_args}) AS (metric, tile_score, quantile_score)")
        .groupBy("metric", "tile_score", "quantile_score")
        .agg(F.count("*").alias("customers"))
    )
