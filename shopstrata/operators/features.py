"""The feature space used to compare customers: standardized ``ln(1 + metric)``.

The log transform compresses the long tails of order counts and spend; standardizing weights the three metrics equally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import join_group_summary
from shopstrata.operators.rfm import METRICS

LOGS = tuple(f"log_{name}" for name in METRICS)
FEATURES = tuple(f"z_{name}" for name in METRICS)
SCALING_COLUMNS = tuple(
    f"log_{statistic}_{name}" for statistic in ("mean", "std") for name in METRICS
)


def _with_logs(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "*", *(f"log1p({name}) AS log_{name}" for name in METRICS)
    )


def fit_scaling(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and population standard deviation of each log metric, one row per ``group_cols`` group.

    A constant metric gets a standard deviation of 1, so that it scales to exactly 0.
    """
    means = [f"if(min({log}) = max({log}), min({log}), avg({log}))" for log in LOGS]
    stddevs = [f"if(min({log}) = max({log}), 1D, stddev_pop({log}))" for log in LOGS]
    statistics = (
        F.expr(f"{value} AS {name}")
        for value, name in zip(means + stddevs, SCALING_COLUMNS)
    )
    return _with_logs(metrics).groupBy(*group_cols).agg(*statistics)


def with_features(
    metrics: DataFrame, scaling: DataFrame | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the log metrics, the columns of ``scaling`` and the features. By default, scaling is fit on ``metrics``."""
    if scaling is None:
        scaling = fit_scaling(metrics, group_cols)
    features = (f"{scaled_value_sql(name, name)} AS z_{name}" for name in METRICS)
    return join_group_summary(_with_logs(metrics), scaling, group_cols).selectExpr(
        "*", *features
    )


def scaled_value_sql(value: str, metric: str) -> str:
    """Return SQL that log-transforms and standardizes a raw metric value. The row must have the scaling columns."""
    return f"(log1p({value}) - log_mean_{metric}) / log_std_{metric}"


def squared_distance_sql(point: Sequence[str]) -> str:
    """Return SQL for the squared distance from a row's features to a point, given as SQL for its three coordinates."""
    return " + ".join(
        f"({feature} - {coord}) * ({feature} - {coord})"
        for feature, coord in zip(FEATURES, point)
    )


def coordinates_sql(array: str) -> list[str]:
    """Return SQL for the three coordinates of a point stored in an array."""
    return [f"{array}[{axis}]" for axis in range(len(FEATURES))]
