"""Builders for small shop test datasets. All names, addresses, orders and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
import unicodedata
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopstrata.sources.layouts import CUSTOMERS, TRANSACTIONS, Layout
from shopstrata.sources.tables import INPUT_LAYOUTS

CENTRES = [
    ("Lost Customers", 400, 1, Decimal("40.00")),
    ("At Risk Customers", 200, 3, Decimal("300.00")),
    ("Loyalists", 45, 4, Decimal("250.00")),
    ("Champions", 20, 15, Decimal("1800.00")),
]

# These two characters sort differently by code point than by UTF-16 code unit.
WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{WRAPPED PRESENT}"
CAFE_UNICODE_FORMS = [unicodedata.normalize(form, "Café") for form in ("NFC", "NFD")]
CATEGORIES = [
    "Books",
    "Books",
    "Toys",
    "Garden",
    *CAFE_UNICODE_FORMS,
    "books ",
    "",
    None,
    WIDE_LETTER,
    EMOJI,
]
COUNTRIES = ["Arland", "Arland", "Arland", "Borvia", "Borvia", "arland", "", None]


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_order(
    transaction_id, customer_id, timestamp, value, category="Books", items=1
) -> tuple:
    return (
        transaction_id,
        customer_id,
        parse_timestamp(timestamp),
        value and Decimal(value),
        items,
        category,
    )


def customer(
    customer_id, signup="2023-01-01", country="Arland", name="Test Person", email=...
) -> tuple:
    return (
        customer_id,
        name,
        f"{customer_id}@example.com" if email is ... else email,
        parse_timestamp(signup),
        country,
    )


def to_csv_line(row: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def make_delivery(
    file_name: str,
    received_at: str,
    layout: Layout,
    records: Iterable,
    first_id: int = 1,
) -> list[tuple]:
    """Build one row per line of a delivered CSV file, including the header. Each record is a row or a raw CSV line."""
    lines = [
        to_csv_line(layout.titles),
        *(
            record if isinstance(record, str) else to_csv_line(record)
            for record in records
        ),
    ]
    return [
        (first_id + offset, file_name, parse_timestamp(received_at), line)
        for offset, line in enumerate(lines)
    ]


def append_rows(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append one Parquet file to an input table, renaming it into place so a running stream never reads a partial file."""
    layout = INPUT_LAYOUTS[table]
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(layout.columns, row)) for row in rows], to_arrow_schema(layout.schema)
    )
    file_name = f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(arrow_table, path / f"_{file_name}")
    (path / f"_{file_name}").rename(path / file_name)


def write_shop(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables. Omitted tables are empty, except segment_centres, which defaults to CENTRES."""
    for table, rows in {
        **dict.fromkeys(INPUT_LAYOUTS, ()),
        "segment_centres": CENTRES,
        **tables,
    }.items():
        append_rows(data_dir, table, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build input tables that mix typical rows with every edge case the jobs handle."""
    rng = random.Random(7)
    customers = _make_typical_customers(rng) + _make_edge_case_customers()
    transactions = _make_typical_orders(rng) + _make_edge_case_orders()
    transactions += rng.sample(transactions, 40) + [transactions[0]] * 60
    rng.shuffle(transactions)
    return {
        "raw_transactions": transactions,
        "dim_customers": customers,
        "transaction_csv_lines": _make_order_deliveries(rng),
        "customer_csv_lines": _make_customer_deliveries(rng),
        "report_filters": [
            ("everything", None, None, None, None, None),
            ("everything_again", None, None, None, None, None),
            ("home", "Arland", None, None, None, None),
            ("empty_text", "", None, "", None, None),
            ("loyal_readers", None, "Loyalists", "Books", None, None),
            (
                "all_filters",
                "Borvia",
                "At Risk Customers",
                "Books",
                date(2023, 3, 1),
                date(2024, 1, 31),
            ),
            ("one_day", None, None, None, date(2024, 3, 10), date(2024, 3, 10)),
            ("since", None, None, None, date(2024, 1, 1), None),
            ("swapped_dates", None, None, None, date(2024, 2, 1), date(2024, 1, 1)),
            ("nowhere", "Atlantis", None, None, None, None),
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp between March 2023 and June 2024, excluding September."""
    timestamp = datetime(2023, 3, 1) + timedelta(
        days=rng.randrange(470), seconds=rng.randrange(86_400)
    )
    return timestamp.replace(month=8) if timestamp.month == 9 else timestamp


def _random_order(rng: random.Random, transaction_id: str, customer_id: str) -> tuple:
    value = rng.choice(
        ["20.00", "50.00", f"{rng.uniform(1, 300):.2f}", f"{rng.uniform(-20, 200):.2f}"]
    )
    timestamp = _random_timestamp(rng)
    category = rng.choice(CATEGORIES)
    return make_order(
        transaction_id, customer_id, timestamp, value, category, rng.randint(1, 5)
    )


def _make_typical_customers(rng: random.Random) -> list[tuple]:
    signups = (_random_timestamp(rng) - timedelta(days=150) for _ in range(150))
    return [
        customer(f"C{i}", signup, rng.choice(COUNTRIES))
        for i, signup in enumerate(signups)
    ]


def _make_typical_orders(rng: random.Random) -> list[tuple]:
    customer_ids = [f"C{int(140 * rng.random() ** 2)}" for _ in range(600)] + [
        "GUEST"
    ] * 400
    return [
        _random_order(rng, f"T{i}", customer_id)
        for i, customer_id in enumerate(customer_ids)
    ]


def _make_edge_case_customers() -> list[tuple]:
    return [
        customer("GUEST", "2022-11-15 08:00:00"),
        customer("", name=""),
        customer(EMOJI, name=EMOJI * 100),
        customer(WIDE_LETTER),
        customer("ID_OVER_TEN_LONG"),
        customer("NO_SIGNUP", signup=None, email=" Shared@Example.com"),
        customer("UNDATED", signup=None, email="shared@example.com "),
        customer("NO_NAME", name=None, email="SHARED@example.com"),
        customer("NO_EMAIL", email=None),
        customer("BLANK_1", email=" "),
        customer("BLANK_2", email=""),
        customer("ACCENT_1", email="É@example.com"),
        customer("ACCENT_2", email="é@example.com"),
        customer("LONG_NAME", name="n" * 101),
        customer("LONG_LAND", country="c" * 51),
        customer("QUOTED", name=' "Last, First"\nsecond line\\ '),
        customer("NEWCOMER", "2024-07-02 13:00:00"),
        customer("REFUNDED"),
        customer("ZERO"),
        customer("WHALE"),
        customer("TWIN_TIMES", "2024-03-20"),
        customer("SLEEPER"),
    ]


def _make_edge_case_orders() -> list[tuple]:
    customer_ids = [
        "",
        EMOJI,
        WIDE_LETTER,
        "ID_OVER_TEN_LONG",
        "NO_SIGNUP",
        "NO_NAME",
        "LONG_NAME",
        "QUOTED",
        "c1",
        "C1 ",
    ]
    return [
        *(
            make_order(f"B{i}", customer_id, "2024-01-31 23:59:59.999999", "20.00")
            for i, customer_id in enumerate(customer_ids)
        ),
        *(
            make_order(f"W{i}", "WHALE", "2023-06-01", "99999999.99")
            for i in range(101)
        ),
        make_order("LATEST", "DELETED", "2024-06-30 12:00:00", "15.00"),
        make_order("NO_BUYER", None, "2024-08-01", "10.00"),
        make_order("NO_TIME", "C1", None, "10.00"),
        make_order("NO_VALUE", "C2", "2024-08-01", None),
        make_order("NO_ITEMS", "C3", "2024-02-29", "10.00", items=None),
        make_order("NOTHING", "GHOST", None, None, None, None),
        make_order("NUMBER_OVER_TEN", "C4", "2024-01-01", "10.00"),
        make_order("LONG_KIND", "C5", "2024-01-01", "10.00", "k" * 51),
        make_order("R1", "REFUNDED", "2023-05-01", "30.00"),
        make_order("R2", "REFUNDED", "2023-11-01", "-30.01"),
        make_order("Z1", "ZERO", "2023-05-01", "-30.00", "Toys"),
        make_order("Z2", "ZERO", "2023-12-01", "30.00"),
        # This local time does not exist in the test session's time zone (DST gap).
        make_order("TW2", "TWIN_TIMES", "2024-03-10 02:30:00", "8.00", "Toys"),
        make_order("TW1", "TWIN_TIMES", "2024-03-10 02:30:00", "8.00", None),
        make_order("S1", "SLEEPER", "2023-03-01", "5.00"),
        make_order("S2", "SLEEPER", "2023-04-01", "5.00"),
        make_order("S3", "SLEEPER", "2023-10-18", "5.00"),
        make_order("S5", "SLEEPER", "2024-05-05 00:00:00.000001", "5.00"),
        make_order("S4", "SLEEPER", "2024-05-05 00:00:00.000001", "6.00"),
    ]


def _make_order_deliveries(rng: random.Random) -> list[tuple]:
    new_orders = [
        _random_order(rng, f"N{i}", rng.choice(["GUEST", "C7", f"D{i % 45}"]))
        for i in range(240)
    ]
    stale_order = make_order("TWICE", "C1", "2023-09-09", "3")
    corrections = [
        make_order("LATEST", "DELETED", "2023-04-01 10:00:00", "15.00"),
        make_order("R1", "C9", "2023-05-01", "30.00"),
        make_order("R2", "C9", "2023-11-01", "-1.5", "Toys"),
        make_order("Z2", "ZERO", "2023-12-01", "30"),
        make_order("NO_TIME", "C1", "2024-07-05", "10.00"),
        make_order("TWICE", "D1", "2024-01-01", "1.00"),
        make_order("TWICE", "NEVER", "2024-01-02", "2.00", 'Pots, "Pans"'),
    ]
    malformed = [
        "",
        "X1,C1",
        'X2,C1,2024-01-01 00:00:00,1,1,"open',
        "X3,C1,2023-02-29 00:00:00,1,1,Books",
    ]
    malformed += [
        "X4,C1,2024-01-01 00:00:00,1e3,1,Books",
        "T0,C1,2024-01-01 00:00:00,1,1," + "k" * 51,
    ]
    return [
        *make_delivery(
            "late.csv",
            "2024-07-09",
            TRANSACTIONS,
            corrections + new_orders[:40] + malformed,
        ),
        *make_delivery(
            "early.csv",
            "2024-07-01",
            TRANSACTIONS,
            [*new_orders[20:150], stale_order],
            1000,
        ),
        *make_delivery(
            "middle.csv", "2024-07-04", TRANSACTIONS, new_orders[150:] + malformed, 2000
        ),
    ]


def _make_customer_deliveries(rng: random.Random) -> list[tuple]:
    new_customers = [
        customer(f"D{i}", _random_timestamp(rng), rng.choice(COUNTRIES))
        for i in range(50)
    ]
    updates = [
        customer("ZERO"),
        customer("NO_NAME", name='Last, "Nick"'),
        customer("D1", country="Borvia"),
    ]
    malformed = [
        "",
        "D90;Semi;a@example.com;2024-01-01 00:00:00;Arland",
        "D91,Name,a@example.com,2024-01-01,Arland",
    ]
    return [
        *make_delivery(
            "late.csv", "2024-07-06", CUSTOMERS, new_customers[20:] + updates
        ),
        *make_delivery(
            "early.csv",
            "2024-07-01",
            CUSTOMERS,
            [*new_customers[:25], customer("FUTURE", "2025-01-01"), *malformed],
            1000,
        ),
    ]
