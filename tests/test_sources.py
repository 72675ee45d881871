from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shopstrata.errors import MissingInputError, SettingsError
from shopstrata.sources import scratch
from shopstrata.sources.layouts import CUSTOMERS, TRANSACTIONS
from shopstrata.sources.tables import OutputFolder, ShopTables, local_table
from tests import shops
from tests.comparison import assert_same_rows


def test_csv_round_trip_preserves_customers(spark, tmp_path):
    rng = random.Random(5)

    def random_text() -> str | None:
        """Return None, an empty string, or random characters that CSV parsers often mishandle."""
        characters = rng.choices(
            '"", \t\\\r\n#\0\N{BYTE ORDER MARK}\N{WRAPPED PRESENT}a',
            k=rng.randint(1, 6),
        )
        return rng.choice([None, "", "".join(characters)])

    timestamps = [
        None,
        "0001-01-01",
        "2024-03-10 02:30:00.000001",
        "9999-12-31 23:59:59.999999",
    ]
    customers = [
        shops.customer(
            random_text() or "",
            rng.choice(timestamps),
            random_text(),
            random_text(),
            random_text(),
        )
        for _ in range(3000)
    ]
    customers_df = local_table(spark, customers, CUSTOMERS.schema).repartition(3)
    output = OutputFolder(spark, str(tmp_path))
    output.replace_csv(CUSTOMERS.name, customers_df, CUSTOMERS.titles)
    records = output.read_csv(CUSTOMERS).toArrow().to_pylist()
    assert_same_rows([record.values() for record in records], customers)


def test_rejects_parquet_table_with_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("'C1' AS CustomerID", "'' AS Name").write.parquet(
        str(tmp_path / "dim_customers.parquet")
    )
    with pytest.raises(
        MissingInputError,
        match="lacks the columns customer_id, email, signup_date, country",
    ):
        ShopTables(spark, str(tmp_path)).read("dim_customers")


# Both files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "CustomerID,Email,Name,SignupDate,Country\nC1,a@example.com,Made Up,2024-01-01 00:00:00,Arland\n",
        "CustomerID,Name,Email,SignupDate,Country\nC1,Made Up,a@example.com,soon,Arland\n",
    ],
)
def test_rejects_csv_with_invalid_header_or_value(spark, tmp_path, text):
    (tmp_path / "dim_customers.csv").write_text(text)
    with pytest.raises(
        Exception, match="CSV header does not conform|CAST_INVALID_INPUT"
    ):
        ShopTables(spark, str(tmp_path)).customers.collect()


def test_line_numbers_are_stable_across_file_splits_and_ids_are_unique(
    spark, tmp_path, configure
):
    def read_numbered_lines(max_partition_bytes: str) -> list:
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        lines_df = ShopTables(spark, str(tmp_path)).transaction_lines
        return sorted(
            lines_df.select("file_name", "line_id", "line_number", "line").collect()
        )

    lines = [
        ",".join(TRANSACTIONS.titles),
        *("" if i % 3 else f"line {i}" for i in range(1000)),
    ]
    names = ["day=1/a b+c.csv", "day=2/a b+c.csv"]
    for path in (tmp_path / "transaction_csv_lines.csv" / name for name in names):
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines) + "\n")
    rows = read_numbered_lines("128m")
    assert [(row.file_name, *row[2:]) for row in rows] == [
        (name, *entry) for name in names for entry in enumerate(lines, 1)
    ]
    assert len({row.line_id for row in rows}) == len(rows)
    assert read_numbered_lines("500") == read_numbered_lines("1700") == rows


@pytest.mark.parametrize(
    "foreign_file", ["calendar", "calendar/notes.txt", "calendar/.settings"]
)
def test_does_not_overwrite_unmanaged_files(spark, tmp_path, foreign_file):
    path = tmp_path / foreign_file
    path.parent.mkdir(exist_ok=True)
    path.write_text("keep me")
    with pytest.raises(SettingsError, match="no job has written"):
        OutputFolder(spark, str(tmp_path)).replace("calendar", spark.range(1))
    assert path.read_text() == "keep me"


def test_failed_write_preserves_previous_table(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="simulated failure"):
        output.replace(
            "numbers",
            spark.range(90).selectExpr(
                "IF(id < 80, id, raise_error('simulated failure')) AS id"
            ),
        )
    assert spark.read.parquet(output.path("numbers")).count() == 3
    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith("_")
    ] == ["numbers"]

    assert output.replace("numbers", spark.range(5)).count() == 5
    (backup_dir,) = (tmp_path / "_replaced" / "numbers").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(
                scratch.materialize(spark.range(1), "numbers").inputFiles()[0]
            ).path
        )

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.shared_folder(stub_spark)
