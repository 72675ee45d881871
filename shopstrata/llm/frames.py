"""Input and output column conventions shared by all operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.columns import ColumnOrName, as_column


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def pack(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns``, nesting the input columns in a ``packed`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("packed"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the packed input columns and append ``result_columns``, which replace any columns of the same name."""
    passthrough = [
        name
        for name in df.schema["packed"].dataType.names
        if name.lower() not in result_columns
    ]
    columns = {
        **{name: F.col("packed")[name] for name in passthrough},
        **result_columns,
    }
    return df.select(*(column.alias(name) for name, column in columns.items()))
