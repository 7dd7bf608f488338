"""Streaming monitors for the POS feed: data quality, return spikes and per-store feed gaps.

The first two are stateful streaming aggregations, whose state Spark keeps in their checkpoints.
The gap monitor's only state is a table of the intervals in which each store was active.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lead,
    lit,
    unix_micros,
    window,
)

from tillhouse.functions import text
from tillhouse.functions.calendar import SECONDS_PER_DAY, utc_day, utc_hour
from tillhouse.functions.kpis import IS_SALE_OR_RETURN, totals
from tillhouse.maintenance.feeds import POS_FEED
from tillhouse.plans.cleaning import LINES
from tillhouse.sources.inputs import InputFolder
from tillhouse.storage.scratch import temporary_tables
from tillhouse.storage.tables import Table, by_utc_month
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    replace_rows_by_key,
    run_stream,
    upsert,
)

LATE_AFTER_DAYS = 1
ALERT_PERIOD, ALERT_STEP = "7 days", "1 day"
IS_ALERT = "return_count >= 3 AND return_count >= 0.15 * message_count"
MAX_GAP_MICROS = SECONDS_PER_DAY * 10**6

_QUALITY_COUNT_COLUMNS = (
    "deliveries",
    "messages",
    "invalid",
    "voids",
    "undated",
    "late",
)
FEED_QUALITY = Table(
    "gold",
    "live_feed_quality",
    {"hour_start": "timestamp", **dict.fromkeys(_QUALITY_COUNT_COLUMNS, "bigint")},
    by_utc_month("hour_start"),
)
RETURN_ALERTS = Table(
    "gold",
    "live_return_alerts",
    {
        "employee_id": "bigint",
        "period_start": "timestamp",
        "period_end": "timestamp",
        "message_count": "bigint",
        "return_count": "bigint",
    },
    by_utc_month("period_start"),
)
FEED_GAPS = Table(
    "gold",
    "live_store_feed_gaps",
    {
        "store": "string",
        "silent_from": "timestamp",
        "silent_until": "timestamp",
        "silent_seconds": "bigint",
    },
    by_utc_month("silent_from"),
)
ACTIVE_INTERVALS = Table(
    "silver",
    "live_store_spells",
    {"store": "string", "first_sent_at": "timestamp", "last_sent_at": "timestamp"},
    by_utc_month("last_sent_at"),
)


def compute_hourly_quality(messages: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages and messages with each quality flag per UTC hour sent."""
    hour_start = utc_hour(col("sent_at")).alias("hour_start")
    is_valid = expr(POS_FEED.is_usable)
    deduplicated_df = (
        LINES.typed(messages)
        .select(
            "message_id",
            hour_start,
            lit(True).alias("messages"),
            (~is_valid).alias("invalid"),
            (is_valid & expr(POS_FEED.is_void)).alias("voids"),
            isnull("sale_date").alias("undated"),
            (datediff(utc_day(col("sent_at")), "sale_date") > LATE_AFTER_DAYS).alias(
                "late"
            ),
        )
        .dropDuplicates(["message_id"])
    )
    deliveries_df = messages.select(hour_start, lit(True).alias("deliveries"))
    return (
        deduplicated_df.unionByName(deliveries_df, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(*(count_if(column).alias(column) for column in _QUALITY_COUNT_COLUMNS))
    )


def compute_weekly_returns(messages: DataFrame) -> DataFrame:
    """Count distinct messages and returns per employee over seven-day sliding windows.

    A new window starts at every UTC midnight.
    """
    return (
        LINES.valid(messages, ["message_id", "sent_at", "employee_id", "is_return"])
        .where(IS_SALE_OR_RETURN)
        .dropDuplicates(["message_id"])
        .groupBy("employee_id", window("sent_at", ALERT_PERIOD, ALERT_STEP))
        .agg(count("*").alias("message_count"), *totals("return_count"))
        .withColumns(
            {"period_start": col("window.start"), "period_end": col("window.end")}
        )
        .select(*RETURN_ALERTS.columns)
    )


def get_daily_active_intervals(messages: DataFrame) -> DataFrame:
    """Return the first and last message timestamps per store and UTC day.

    One interval per day is enough because a gap within a day cannot exceed `MAX_GAP_MICROS`.
    """
    return (
        messages.where("store IS NOT NULL")
        .groupBy(text.store_name(col("store")).alias("store"), utc_day(col("sent_at")))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .select(*ACTIVE_INTERVALS.columns)
    )


def merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each store's intervals that overlap or are at most `MAX_GAP_MICROS` apart."""
    store_window = Window.partitionBy("store").orderBy("first_sent_at", "last_sent_at")
    preceding_window = store_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = unix_micros("first_sent_at") - unix_micros(
        F.max("last_sent_at").over(preceding_window)
    )
    return (
        intervals_df.withColumn("after_gap", gap_micros > MAX_GAP_MICROS)
        .withColumn("gaps_before", count_if("after_gap").over(store_window))
        .groupBy("store", "gaps_before")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
        .drop("gaps_before")
    )


def find_feed_gaps(intervals_df: DataFrame) -> DataFrame:
    """Return the gaps between each store's consecutive active intervals."""
    next_start = lead("first_sent_at").over(
        Window.partitionBy("store").orderBy("first_sent_at")
    )
    gap_seconds_sql = (
        "(unix_micros(silent_until) - unix_micros(silent_from)) div 1000000"
    )
    return (
        intervals_df.withColumns(
            {"silent_from": col("last_sent_at"), "silent_until": next_start}
        )
        .where("silent_until IS NOT NULL")
        .withColumn("silent_seconds", expr(gap_seconds_sql))
        .select(*FEED_GAPS.columns)
    )


def _read_till_stream(spark: SparkSession, input_dir: str, pace: Pace) -> DataFrame:
    return InputFolder(spark, input_dir).feed_stream(LINES.layout, pace.files_per_batch)


def stream_feed_quality(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the feed's duplicate, invalid, void, undated and late messages per hour."""
    warehouse = Warehouse(spark, warehouse_dir)

    def write_batch(hourly_counts_df: DataFrame, _batch_id: int) -> None:
        upsert(warehouse, FEED_QUALITY, ["hour_start"], hourly_counts_df)

    stream_df = compute_hourly_quality(_read_till_stream(spark, input_dir, pace))
    return run_stream(
        warehouse, FEED_QUALITY, stream_df, write_batch, pace, output_mode="update"
    )


def stream_return_alerts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on employees with a high seven-day return rate; later sales may clear the alert."""
    warehouse = Warehouse(spark, warehouse_dir)

    def write_batch(weekly_counts_df: DataFrame, _batch_id: int) -> None:
        upsert(
            warehouse,
            RETURN_ALERTS,
            ["employee_id", "period_start"],
            weekly_counts_df,
            keep=IS_ALERT,
        )

    stream_df = compute_weekly_returns(_read_till_stream(spark, input_dir, pace))
    return run_stream(
        warehouse, RETURN_ALERTS, stream_df, write_batch, pace, output_mode="update"
    )


def stream_store_feed_gaps(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track gaps longer than a day in each store's POS feed; a late message may close a gap."""
    warehouse = Warehouse(spark, warehouse_dir)

    def write_batch(messages: DataFrame, _batch_id: int) -> None:
        warehouse.finish_rewrite(ACTIVE_INTERVALS)
        with temporary_tables(spark) as materialize:
            daily_intervals_df = materialize(get_daily_active_intervals(messages))
            affected_stores_df = daily_intervals_df.select("store").distinct()
            existing_df = warehouse.read(ACTIVE_INTERVALS).join(
                affected_stores_df, "store", "left_semi"
            )
            merged_df = materialize(
                merge_intervals(existing_df.union(daily_intervals_df))
            )
            replace_rows_by_key(
                warehouse, ACTIVE_INTERVALS, affected_stores_df, merged_df
            )
            replace_rows_by_key(
                warehouse, FEED_GAPS, affected_stores_df, find_feed_gaps(merged_df)
            )

    return run_stream(
        warehouse,
        FEED_GAPS,
        _read_till_stream(spark, input_dir, pace),
        write_batch,
        pace,
    )
