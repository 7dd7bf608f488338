"""Streaming ingestion of POS files into the bronze layer."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.sources.csv_dialects import (
    REJECTED_COLUMNS,
    parse_valid_lines,
    get_rejected_lines,
)
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.layouts import TILL_LINES
from tillhouse.sources.text_files import (
    compute_block_offsets,
    add_line_numbers,
    add_serial_numbers,
)
from tillhouse.storage.scratch import temporary_tables
from tillhouse.storage.tables import Partitioning, Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Each row records its micro-batch ID and UTC arrival date (yyyymmdd), and is partitioned by that date.
ARRIVAL_COLUMNS = {"batch_id": "bigint", "arrived_on": "int"}
BY_ARRIVAL_DAY = Partitioning("day", ("arrived_on",), lambda day: day)
INGESTED_LINES = Table(
    "bronze",
    "live_raw_pos_transactions",
    {
        "file_name": "string",
        "line_no": "bigint",
        **TILL_LINES.columns,
        **ARRIVAL_COLUMNS,
    },
    BY_ARRIVAL_DAY,
)
REJECTED_LINES = Table(
    "quarantine", "live_pos_csv", REJECTED_COLUMNS | ARRIVAL_COLUMNS, BY_ARRIVAL_DAY
)


def append_batch_idempotently(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch. On replay, replace any rows written by the interrupted attempt."""
    warehouse.finish_rewrite(table)
    batch_marker = warehouse.note(table, "last_batch")
    last_batch_id, arrival_day = batch_marker.read_json() or (None, None)
    if last_batch_id != batch_id:
        arrival_day = int(f"{datetime.now(timezone.utc):%Y%m%d}")
        batch_marker.write_json([batch_id, arrival_day])
    batch_df = batch_df.withColumns(
        {"batch_id": lit(batch_id), "arrived_on": lit(arrival_day)}
    )
    if last_batch_id == batch_id:
        other_batches_df = warehouse.read(table, [arrival_day]).where(
            col("batch_id") != batch_id
        )
        warehouse.rewrite(table, other_batches_df.unionByName(batch_df), [arrival_day])
    else:
        warehouse.append(table, batch_df, [arrival_day])


def stream_bronze_pos_ingest(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming POS line exactly once to the bronze table or the quarantine table."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = InputFolder(spark, input_dir)

    def load_lines(lines_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(
            warehouse, INGESTED_LINES, parse_valid_lines(lines_df, TILL_LINES), batch_id
        )
        append_batch_idempotently(
            warehouse,
            REJECTED_LINES,
            get_rejected_lines(lines_df, TILL_LINES),
            batch_id,
        )

    def load_files(raw_df: DataFrame, batch_id: int) -> None:
        lines_df = add_serial_numbers(raw_df)
        with temporary_tables(spark) as materialize:
            load_lines(
                add_line_numbers(
                    lines_df, materialize(compute_block_offsets(lines_df, lit(1)))
                ),
                batch_id,
            )

    write_batch = load_files if inputs.has_csv_files(TILL_LINES) else load_lines
    stream_df = inputs.csv_stream(TILL_LINES, pace.files_per_batch)
    return run_stream(warehouse, INGESTED_LINES, stream_df, write_batch, pace).drop(
        *ARRIVAL_COLUMNS
    )
