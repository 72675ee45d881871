from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from shopstrata.functions import dates, numbers
from shopstrata.sources.tables import local_table


def test_elapsed_time_matches_python(spark):
    start = datetime(2024, 3, 10, 2, 30)
    hours = [
        timedelta(hours=count)
        for count in (0, 24, -24, 25, -25, 10_260, 24 * 365 * 7000)
    ]
    deltas = [
        delta + timedelta(microseconds=offset)
        for delta in hours
        for offset in (-1, 0, 1)
    ]
    df = local_table(
        spark,
        [(start, start + delta) for delta in deltas],
        "start timestamp_ntz, end timestamp_ntz",
    )
    result = df.select(
        dates.elapsed_days("start", "end"), dates.elapsed_microseconds("start", "end")
    ).collect()
    assert result == [
        (delta.days, delta // timedelta(microseconds=1)) for delta in deltas
    ]


def test_ceil_to_day_rounds_up_except_at_midnight(spark):
    df = local_table(
        spark,
        [(datetime(2024, 2, 29),), (datetime(2024, 2, 29, 0, 0, 0, 1),)],
        "time timestamp_ntz",
    )
    assert df.select(dates.ceil_to_day("time")).collect() == [
        (date(2024, 2, 29),),
        (date(2024, 3, 1),),
    ]


def test_ratio_is_zero_for_zero_or_null_denominator(spark):
    cases = {
        (1, 4): 0.25,
        (1, 0): 0.0,
        (1, None): 0.0,
        (None, 0): 0.0,
        (None, 4): None,
        (1, -2): -0.5,
    }
    result = (
        local_table(spark, list(cases), "a int, b int")
        .select(numbers.ratio("a", "b"))
        .collect()
    )
    assert [row[0] for row in result] == list(cases.values())


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (124_999_999_999, 10**12): "0.12",
        (201, 200): "1.01",
        (1, 0): None,
    }
    result = (
        local_table(spark, list(cases), "a long, b long")
        .select(numbers.rounded_ratio("a", "b", 5, 2))
        .collect()
    )
    assert [row[0] for row in result] == [
        text and Decimal(text) for text in cases.values()
    ]
