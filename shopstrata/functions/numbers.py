"""Column expressions for money and ratios. Amounts use decimal types so that sums do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.functions.columns import ColumnOrName, as_column

MONEY = "decimal(20,2)"


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Return the sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(20,0)") * Decimal("0.01")).cast(MONEY)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide safely for dashboards: return 0 if the denominator is 0 or null, otherwise propagate a null numerator."""
    divisor = as_column(denominator).cast("double")
    return F.when(
        divisor != 0, as_column(numerator).cast("double") / divisor
    ).otherwise(0.0)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int, scale: int
) -> Column:
    """Return the exact quotient as a decimal rounded half away from zero, or null if the denominator is 0.

    Decimal division already rounds, and double rounding can turn 0.12499996 into 0.13. Truncating the quotient to
    ``scale + 1`` decimal places preserves the digit that determines the final rounding.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_numerator = as_column(numerator).cast("decimal(28,2)") * scale_factor
    scaled_quotient = F.call_function(
        "div", scaled_numerator, F.nullifzero(denominator).cast("decimal(28,2)")
    )
    return (scaled_quotient.cast("decimal(20,0)") * (Decimal(1) / scale_factor)).cast(
        f"decimal({precision},{scale})"
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(as_column(part) * 100, total, 5, 2)


def uniform_hash(*columns: ColumnOrName, seed: int) -> Column:
    """Hash the columns to a uniform value in [0, 1). Unlike ``rand``, the result does not depend on partitioning."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / float(2**53)
