"""Approximate the segments with threshold rules on the raw metrics, extracted from a shallow decision tree."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.errors import SegmentationError
from shopstrata.operators.rfm import METRICS
from shopstrata.sources.tables import local_table

BOUNDS = tuple(f"{name}_{side}" for name in METRICS for side in ("low", "high"))
THRESHOLDS_PER_METRIC = 128

RuleBounds = dict[str, float]


def _iter_leaf_bounds(lines: Iterator[str], bounds: RuleBounds) -> Iterator[RuleBounds]:
    """Parse the next subtree of a tree's debug string and yield each leaf's bounds. The leaves partition ``bounds``."""
    split_match = re.search(r"If \(feature (\d+) <= (\S+)\)", next(lines))
    if not split_match:
        yield bounds
        return
    metric = METRICS[int(split_match[1])]
    threshold = float(split_match[2])
    yield from _iter_leaf_bounds(lines, {**bounds, f"{metric}_high": threshold})
    next(lines)
    yield from _iter_leaf_bounds(lines, {**bounds, f"{metric}_low": threshold})


def _bounds_to_sql(bounds: RuleBounds) -> str:
    lower_conditions = [
        f"double({name}) > {bounds[f'{name}_low']}D"
        for name in METRICS
        if f"{name}_low" in bounds
    ]
    upper_conditions = [
        f"double({name}) <= {bounds[f'{name}_high']}D"
        for name in METRICS
        if f"{name}_high" in bounds
    ]
    return " AND ".join(lower_conditions + upper_conditions) or "true"


def _learn_rule_bounds(segmented: DataFrame, max_depth: int) -> list[RuleBounds]:
    if segmented.isEmpty():
        return [{}]
    training = VectorAssembler(inputCols=list(METRICS), outputCol="features").transform(
        segmented
    )
    classifier = DecisionTreeClassifier(
        labelCol="kmeans_cluster",
        maxDepth=max_depth,
        maxBins=THRESHOLDS_PER_METRIC,
        seed=0,
    )
    tree = classifier.fit(training)
    _, *node_lines = tree.toDebugString.splitlines()
    leaf_bounds = list(_iter_leaf_bounds(iter(node_lines), {}))
    if 2 * len(leaf_bounds) - 1 != tree.numNodes:
        raise SegmentationError(
            "Cannot read the rules: this version of Spark describes its trees in an unknown form."
        )
    return leaf_bounds


def learn_rules(segmented: DataFrame, max_depth: int = 4) -> DataFrame:
    """Learn up to ``2 ** max_depth`` rules and count each rule's matches and correct predictions.

    The rules are mutually exclusive and exhaustive. A rule matches when ``low < metric <= high`` for every metric,
    with null meaning unbounded, and predicts the most common segment among its matching customers.
    """
    segmented = segmented.where("kmeans_cluster IS NOT NULL")
    bounds_by_rule = dict(enumerate(_learn_rule_bounds(segmented, max_depth), start=1))
    rules = local_table(
        segmented.sparkSession,
        [
            (rule_id, *map(bounds.get, BOUNDS))
            for rule_id, bounds in bounds_by_rule.items()
        ],
        ", ".join(["rule_id int", *(f"{bound} double" for bound in BOUNDS)]),
    )
    cases = " ".join(
        f"WHEN {_bounds_to_sql(bounds)} THEN {rule_id}"
        for rule_id, bounds in bounds_by_rule.items()
    )
    rule_stats = (
        segmented.groupBy(F.expr(f"CASE {cases} END AS rule_id"), "customer_segment")
        .count()
        .groupBy("rule_id")
        .agg(
            F.max(F.struct("count", "customer_segment"))["customer_segment"].alias(
                "customer_segment"
            ),
            F.sum("count").alias("customers"),
            F.max("count").alias("correct"),
        )
    )
    return rules.join(rule_stats, "rule_id")
