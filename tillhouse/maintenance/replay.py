"""Replay quarantined POS lines whose employee ID or amount only needs reformatting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from tillhouse.functions.calendar import MONTH
from tillhouse.functions.kpis import totals
from tillhouse.functions.ratios import amount_or_zero
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.bronze import read_raw
from tillhouse.plans.cleaning import LINES
from tillhouse.plans.silver import ensure_clean_tables, with_null_message_metadata
from tillhouse.quality.till_lines import INVALID_LINES, find_invalid_rows
from tillhouse.storage.scratch import temporary_tables
from tillhouse.storage.warehouse import Warehouse

REPLAY_OPERATION = "quarantine replay"

# Regex replacements for repairable formats: E42 and 42.0 for IDs, $12 and (12) for amounts.
REPAIR_PATTERNS = {
    "employee_id": {r"E(\d+)": "$1", r"(\d+)\.0": "$1"},
    "sale_amount": {r"\$(.*)": "$1", r"\((.*)\)": "-$1"},
}


def repaired(raw_df: DataFrame) -> DataFrame:
    """Normalize `employee_id` and `sale_amount`, applying at most one repair to each value."""
    columns = {}
    for name, repairs in REPAIR_PATTERNS.items():
        value = trim(name)
        anchored = {
            rf"(?s)\A{pattern}\z": replacement
            for pattern, replacement in repairs.items()
        }
        cases = (
            when(value.rlike(regex), regexp_replace(value, regex, anchored[regex]))
            for regex in anchored
        )
        columns[name] = coalesce(*cases, value)
    return raw_df.withColumns(columns)


def replay_quarantine(warehouse: Warehouse) -> None:
    """Insert repaired lines with new, non-voided keys and remove repaired rows from quarantine.

    Keys are recorded before the insert, and the quarantine is rewritten last. An interrupted run
    can therefore resume with the remaining rows and tell recovered lines from existing ones.
    """

    def exclude_existing_keys(df: DataFrame, existing_df: DataFrame) -> DataFrame:
        # Semi-join on the small key set first to avoid shuffling all stored lines.
        matched_keys = join_null_safe(
            existing_df.select(*LINES.key), df, LINES.key, "left_semi"
        )
        return join_null_safe(df, matched_keys, LINES.key, "left_anti")

    with warehouse.updating(REPLAY_OPERATION, LINES.table), temporary_tables(
        warehouse.spark
    ) as stage:
        quarantined = warehouse.read(INVALID_LINES)
        existing = warehouse.read(LINES.table).unionByName(
            warehouse.read(LINES.voids), allowMissingColumns=True
        )
        inserts = stage(
            exclude_existing_keys(stage(LINES.clean(repaired(quarantined))), existing)
        )
        if months := LINES.partitioning.values_in(inserts):
            unrecorded = exclude_existing_keys(inserts, warehouse.read(LINES.recovered))
            warehouse.append(LINES.recovered, unrecorded, partitions=None)
            warehouse.append(LINES.table, with_null_message_metadata(inserts), months)
        typed_df = LINES.typed(
            repaired(quarantined.withColumn("as_delivered", struct("*")))
        )
        if not typed_df.where(LINES.is_valid).isEmpty():
            still_invalid = typed_df.where(f"({LINES.is_valid}) IS NOT TRUE")
            warehouse.rewrite(
                INVALID_LINES, still_invalid.select("as_delivered.*"), None
            )


def summarize_recovery_by_month(
    lines: DataFrame, recovered_keys: DataFrame
) -> DataFrame:
    """Return monthly line counts and sales, with the portion recovered from quarantine."""
    keys = recovered_keys.withColumn("back", lit(True))
    flagged_lines = join_null_safe(lines, keys, LINES.key, "left")
    recovered_amount = when(col("back") & isnull("message_id"), col("sale_amount"))
    return flagged_lines.groupBy(*MONTH).agg(
        *totals("line_count", "total_sales"),
        count(recovered_amount).alias("recovered_lines"),
        amount_or_zero(F.sum(recovered_amount)).alias("recovered_sales"),
    )


def pos_quarantine_replay(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair and replay quarantined POS lines, then summarize the recovered sales."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_clean_tables(warehouse, input_dir, LINES, resuming=REPLAY_OPERATION)
    warehouse.finish_rewrite(INVALID_LINES)
    if warehouse.holds(LINES.recovered):
        warehouse.register(INVALID_LINES)
    else:
        warehouse.replace(
            INVALID_LINES, find_invalid_rows(read_raw(spark, input_dir, LINES.layout))
        )
        warehouse.replace(
            LINES.recovered, warehouse.read(LINES.recovered, partitions=[])
        )
    replay_quarantine(warehouse)
    return summarize_recovery_by_month(
        warehouse.read(LINES.table), warehouse.read(LINES.recovered)
    )
