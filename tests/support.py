"""Test helpers for building small input directories and comparing results with reference SQL."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import layouts

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SOURCE_SCHEMAS = {
    name: pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()})
    for layout in (*layouts.ALL_LAYOUTS, layouts.NEXT_QUARTER)
    for name, columns in (
        (layout.raw_name, layout.columns),
        (layout.csv_name, layouts.CSV_LINE_COLUMNS),
        (layout.feed_name, layout.feed_columns),
    )
}
FEED_START = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _make_string_row(defaults: dict, overrides: dict) -> dict:
    values = defaults | overrides
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_pos_line(record_id, **overrides) -> dict:
    """Build a raw POS line from valid defaults and the given overrides."""
    values = (
        record_id,
        7,
        2025,
        7,
        "July",
        "2025-07-01",
        100,
        50,
        "Kettle",
        "20.00",
        1,
        "yes",
    )
    defaults = dict(
        zip(layouts.TILL_LINES.columns, (*values, 0, 0, 0, 0, "North"), strict=True)
    )
    return _make_string_row(defaults, overrides)


def employee(employee_id, **overrides) -> dict:
    """Build a raw row for a fictional employee, applying the given overrides."""
    values = (
        employee_id,
        "Ada",
        f"No{employee_id}",
        "Seller",
        "Audio",
        "North",
        "2020-01-15",
    )
    defaults = dict(
        zip(layouts.EMPLOYEES.columns, (*values, "15.00", "Full", None), strict=True)
    )
    return _make_string_row(defaults, overrides)


def make_feed_message(message_id: int, row: dict, **offset) -> dict:
    """Build a feed message sent at `FEED_START` plus an offset given as `timedelta` keywords."""
    return {
        "message_id": message_id,
        "sent_at": FEED_START + timedelta(**offset),
        **row,
    }


def append_source_file(input_dir: Path | str, source: str, rows: list[dict]) -> Path:
    """Append rows to a source as a new Parquet file and return its path."""
    file = Path(input_dir, f"{source}.parquet", f"{uuid4().hex}.parquet")
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SOURCE_SCHEMAS[source]), file)
    return file


def write_input(input_dir: Path, **sources: list[dict]) -> str:
    """Write an input directory with the given rows, leaving all other sources empty."""
    for name in SOURCE_SCHEMAS:
        append_source_file(input_dir, name, sources.get(name, []))
    return str(input_dir)


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the sources in an input directory."""
    with duckdb.connect() as connection:
        for source in Path(input_dir).glob("*.parquet"):
            if source.stem in query:
                connection.register(source.stem, pq.read_table(source))
        return connection.sql(query).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(_to_tuples(df.select(*columns or "*").toArrow()))


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> int:
    """Assert schema and rows match the query (floats within tolerance) and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, input_dir)
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(actual.schema, expected.schema):
        assert actual_col.type == expected_col.type or pa.types.is_timestamp(
            actual_col.type
        ), actual_col.name

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    assert Counter(_to_tuples(actual.select(exact_cols))) == Counter(
        _to_tuples(expected.select(exact_cols))
    )
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    for name in float_cols:
        actual_col = actual.sort_by(sort_keys)[name]
        expected_col = expected.sort_by(sort_keys)[name]
        assert actual_col.is_null() == expected_col.is_null(), name
        np.testing.assert_allclose(
            actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
        )
    return actual.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("+- == Initial Plan ==")[0] or plan


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_ids = filter(tracker.getStageInfo, stage_ids)
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_ids))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings. Keys omit the `spark.sql.` prefix."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(owner: type, method: str, on_call: int = 1) -> Iterator[None]:
    """Inject a crash just before call number `on_call` of a method and assert the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


def list_data_files(directory: str) -> set[Path]:
    return {path.relative_to(directory) for path in Path(directory).rglob("*.parquet")}
