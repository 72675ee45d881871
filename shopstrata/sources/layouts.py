"""Explicit schemas for all tables. Schemas are never inferred: an RFM cell such as ``555`` must remain a string."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition, with its CSV header (if different from the name) and maximum length in the star schema."""

    name: str
    type: DataType
    title: str | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class Layout:
    """A table schema with columns in file order. The first column is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def titles(self) -> list[str]:
        return [field.title or field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{field.name} {field.type.simpleString()}" for field in self.fields
        )


# The two source exports, with their CSV headers and the star schema's length limits.
TRANSACTIONS = Layout(
    "transactions",
    (
        Field("transaction_id", StringType(), "TransactionID", max_length=10),
        Field("customer_id", StringType(), "CustomerID", max_length=10),
        Field("transaction_date", TimestampNTZType(), "TransactionDate"),
        Field("order_value", DecimalType(10, 2), "OrderValue"),
        Field("items_count", IntegerType(), "ItemsCount"),
        Field("category", StringType(), "Category", max_length=50),
    ),
)

CUSTOMERS = Layout(
    "customers",
    (
        Field("customer_id", StringType(), "CustomerID", max_length=10),
        Field("name", StringType(), "Name", max_length=100),
        Field("email", StringType(), "Email", max_length=100),
        Field("signup_date", TimestampNTZType(), "SignupDate"),
        Field("country", StringType(), "Country", max_length=50),
    ),
)


def _with_scores(
    name: str, frequency_type: DataType, monetary_type: DataType
) -> Layout:
    return Layout(
        name,
        (
            *CUSTOMERS.fields,
            Field("recency_days", IntegerType(), "Recency"),
            Field("frequency_orders", frequency_type, "Frequency"),
            Field("monetary_spend", monetary_type, "Monetary"),
            Field("r_score", IntegerType(), "R_Score"),
            Field("f_score", IntegerType(), "F_Score"),
            Field("m_score", IntegerType(), "M_Score"),
            Field("rfm_cell", StringType(), "RFM_Cell", max_length=3),
            Field("rfm_score", IntegerType(), "RFM_Score"),
            Field("kmeans_cluster", IntegerType(), "Cluster"),
            Field("customer_segment", StringType(), "Customer_Segment", max_length=50),
        ),
    )


# The segmented customer file has numeric types wide enough for any result; the dimension table uses narrower ones.
SEGMENTED_CUSTOMERS = _with_scores(
    "segmented_customers", LongType(), DecimalType(20, 2)
)
CUSTOMER_DIMENSION = _with_scores(
    "dim_customers_processed", IntegerType(), DecimalType(12, 2)
)
TRANSACTION_FACTS = Layout("fact_transactions", TRANSACTIONS.fields)

RFM_SNAPSHOTS = Layout(
    "rfm_snapshots",
    (
        Field("snapshot_date", DateType()),
        Field("customer_id", StringType()),
        Field("recency", IntegerType()),
        Field("frequency", LongType()),
        Field("monetary", DecimalType(20, 2)),
        Field("r_score", IntegerType()),
        Field("f_score", IntegerType()),
        Field("m_score", IntegerType()),
    ),
)

# Raw CSV deliveries before validation, one row per line.
DELIVERED_LINES = Layout(
    "delivered_lines",
    (
        Field("line_id", LongType()),
        Field("file_name", StringType()),
        Field("received_at", TimestampNTZType()),
        Field("line", StringType()),
    ),
)

# The two manually maintained configuration tables.
SEGMENT_CENTRES = Layout(
    "segment_centres",
    (
        Field("customer_segment", StringType()),
        Field("centre_recency", IntegerType()),
        Field("centre_frequency", IntegerType()),
        Field("centre_monetary", DecimalType(12, 2)),
    ),
)

DASHBOARD_VIEWS = Layout(
    "report_filters",
    (
        Field("view_name", StringType()),
        Field("country", StringType()),
        Field("customer_segment", StringType()),
        Field("category", StringType()),
        Field("date_from", DateType()),
        Field("date_to", DateType()),
    ),
)
