from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from tests.messy_input import generate_messy_tables
from tests.support import assert_matches_sql, list_data_files, settings
from tillhouse.plans import plain_sql
from tillhouse.plans.bronze import bronze_layer_load, load_files
from tillhouse.sources import layouts
from tillhouse.sources.csv_dialects import (
    PLAIN,
    QUOTED,
    parse_valid_lines,
    get_rejected_lines,
)
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.layouts import CSV_LINE_COLUMNS, Layout, to_ddl
from tillhouse.storage.scratch import get_shared_folder
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.ingest import stream_bronze_pos_ingest
from tillhouse.streaming.runner import Pace

TWO_FIELD_LAYOUT = Layout("raw", "csv", "feed", {"one": 3, "two": 3})

# Synthetic, deliberately malformed lines mapped to their expected (PLAIN, QUOTED) outcomes.
LINE_CASES = {
    "a,b": (("a", "b"), ("a", "b")),
    ", ": ((None, " "), (None, " ")),
    "a,bcd\r": ("too_long", ("a", "bcd")),
    "a,\r": (("a", "\r"), ("a", None)),
    "😀😀😀,é": (("😀😀😀", "é"), ("😀😀😀", "é")),
    "": ("too_few_fields", "too_few_fields"),
    '"a,b",c': ("too_many_fields", ("a,b", "c")),
    '"""a""",""': ("too_long", ('"a"', None)),
    '55", "b': (('55"', ' "b'), ('55"', ' "b')),
    '"a,b': (('"a', "b"), "bad_quoting"),
    '""x,b': (('""x', "b"), "bad_quoting"),
    '"' + "x" * 100_000 + '",b': ("too_long", "too_long"),
    "," * 100_000: ("too_many_fields", "too_many_fields"),
}


@pytest.mark.parametrize(("position", "dialect"), [(0, PLAIN), (1, QUOTED)])
def test_every_line_is_either_accepted_or_rejected(spark, position, dialect):
    rows = [
        ("f", line_no, line)
        for line_no, line in enumerate(["a,b", *LINE_CASES], start=1)
    ]
    lines_df = spark.createDataFrame(rows, to_ddl(CSV_LINE_COLUMNS))
    accepted = parse_valid_lines(lines_df, TWO_FIELD_LAYOUT, dialect).collect()
    rejected = get_rejected_lines(lines_df, TWO_FIELD_LAYOUT, dialect).collect()
    outcomes = [(row.line_no, (row.one, row.two)) for row in accepted]
    outcomes += [(row.line_no, row.reason) for row in rejected]
    expected = [outcome[position] for outcome in LINE_CASES.values()]
    assert sorted(outcomes) == list(enumerate(expected, start=2))


@pytest.fixture(scope="module")
def csv_files(tmp_path_factory):
    """Write the messy input's CSV lines to CSV files and return the root directory."""
    root = tmp_path_factory.mktemp("files")
    tables = generate_messy_tables(seed=1)
    for layout in layouts.ALL_LAYOUTS:
        (root / layout.csv_name).mkdir()
        for row in tables[layout.csv_name]:
            with (root / layout.csv_name / row["file_name"]).open("ab") as file:
                file.write(row["line"].encode() + b"\n")
    return str(root)


SMALL_SPLIT_CONFIG = {"files.maxPartitionBytes": "20000", "files.openCostInBytes": "0"}


def _with_short_file_names(df):
    return df.withColumn("file_name", substring_index("file_name", "/", -1))


def test_file_splits_preserve_line_numbers_without_copying_data(
    spark, csv_files, messy_input
):
    scratch_dir = get_shared_folder(spark)
    files_before = list_data_files(scratch_dir)
    with settings(spark, SMALL_SPLIT_CONFIG):
        delivery = InputFolder(spark, csv_files).delivery(layouts.TILL_LINES)
        assert_matches_sql(delivery.accepted, plain_sql.LOADED_LINES, messy_input)
    query = f"FROM ({plain_sql.REJECTED_CSV_LINES}) WHERE table_name = 'raw_pos_transactions'"
    rejected_count = assert_matches_sql(
        _with_short_file_names(delivery.rejected), query, messy_input
    )

    split_count = sum(
        path.stat().st_size // 20000 + 1
        for path in Path(csv_files, "pos_csv").iterdir()
    )
    row_counts = (
        pq.read_metadata(scratch_dir / path).num_rows
        for path in list_data_files(scratch_dir) - files_before
    )
    assert split_count > 10 and sum(row_counts) <= rejected_count + 2 * split_count + 3


def test_load_files_from_arbitrary_paths(spark, tmp_path, warehouse_dir):
    """Repeated headers are loaded as data, and the first line is the header even if it is empty."""
    employees_path = tmp_path / "staff [2025].txt"
    products_dir = tmp_path / "{goods}"
    pos_dir = tmp_path / "t"
    employees_path.write_bytes(b"a,,,,,,,,,\r\n" * 3)
    (products_dir / "older").mkdir(parents=True)
    (products_dir / "older" / "header only").write_bytes(b",,,,,,\n")
    (products_dir / "new").write_bytes(b"\n1,,,,,,\nbare\rreturn\n\n2,,,,,,")
    pos_dir.mkdir()
    for _ in range(2):
        audit_df = load_files(
            Warehouse(spark, warehouse_dir),
            *map(str, (employees_path, products_dir, pos_dir)),
        )
        assert sorted(audit_df.drop("file_name").collect()) == [
            ("raw_employees", 2, 2, 0, None),
            ("raw_products", 0, 0, 0, None),
            ("raw_products", 4, 2, 2, 3),
        ]
    assert [
        row.manager_id for row in spark.table("bronze.raw_employees").collect()
    ] == ["\r"] * 2
    assert spark.table("bronze.raw_products").count() == 2
    hidden_path = employees_path.rename(tmp_path / "_staff.csv")
    with pytest.raises(ValueError, match="hidden"):
        load_files(
            Warehouse(spark, warehouse_dir),
            *map(str, (hidden_path, products_dir, pos_dir)),
        )


def test_batch_load_of_csv_files_matches_line_table(spark, csv_files, messy_input):
    assert_matches_sql(
        bronze_layer_load(spark, csv_files), plain_sql.CSV_LINE_AUDIT, messy_input
    )
    loaded_df = spark.table("bronze.raw_pos_transactions")
    assert_matches_sql(loaded_df, plain_sql.LOADED_LINES, messy_input)


def test_streaming_load_of_csv_files_matches_line_table(spark, csv_files, messy_input):
    with settings(spark, SMALL_SPLIT_CONFIG):
        loaded_df = stream_bronze_pos_ingest(
            spark, csv_files, pace=Pace(files_per_batch=2)
        )
    query = plain_sql.LOADED_LINES_WITH_POSITION
    assert_matches_sql(_with_short_file_names(loaded_df), query, messy_input)
