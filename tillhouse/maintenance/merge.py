"""Merge feed messages into the silver tables.

Each stored row records the message that wrote it, and only a later message may replace it. Merges
are therefore idempotent and independent of batching and arrival order.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode_outer, expr, lit, when

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.calendar import (
    FIRST_PERIOD_YEAR,
    LAST_PERIOD_YEAR,
    day_number_to_date,
)
from tillhouse.maintenance.feeds import CATALOG_FEED, EMPLOYEE_FEED, POS_FEED, Feed
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.silver import ensure_clean_tables
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.layouts import MESSAGE_ORDER
from tillhouse.storage.scratch import temporary_tables
from tillhouse.storage.warehouse import Warehouse

FEED_MERGE = "feed merge"

_VERSION = f"struct({', '.join(MESSAGE_ORDER)})"


def merge(warehouse: Warehouse, feed: Feed, messages: DataFrame) -> None:
    """Merge raw messages into the feed's table without exposing a partial update to reports."""
    with warehouse.updating(FEED_MERGE, feed.entity.table):
        apply_messages(warehouse, feed, messages)


def merge_feeds(
    warehouse: Warehouse,
    input_dir: str,
    feeds: Sequence[Feed],
    operation: str = FEED_MERGE,
) -> None:
    """Like `merge`, but apply all messages from several feeds concurrently."""
    inputs = InputFolder(warehouse.spark, input_dir)
    batches = [(feed, inputs.feed(feed.entity.layout)) for feed in feeds]
    with warehouse.updating(operation, *(feed.entity.table for feed in feeds)):
        map_concurrently(
            warehouse.spark, lambda batch: apply_messages(warehouse, *batch), batches
        )


def apply_messages(warehouse: Warehouse, feed: Feed, messages: DataFrame) -> None:
    """Merge messages without blocking readers, e.g. for a streaming sink that must stay readable.

    Only partitions with updated or deleted rows are rewritten; insert-only partitions are appended
    to. Appends run last, so an interruption never leaves both the old and new row for a key.
    """
    table = feed.entity.table
    warehouse.finish_rewrite(table)
    with temporary_tables(warehouse.spark) as stage:
        latest = stage(feed.latest(messages))
        days = (
            feed.entity.voids.partitioning.values_in(latest)
            if feed.day or feed.is_void
            else []
        )
        pending = _get_pending_changes(warehouse, feed, latest, days)
        if feed.is_void:
            voids = warehouse.read(feed.entity.voids, days)
            changes = stage(_exclude_voided(feed, pending, voids))
            new_voids = changes.where(feed.is_void).join(
                voids, "message_id", "left_anti"
            )
            _append_voids(warehouse, feed, stage(new_voids.select(*voids.columns)))
        else:
            changes = stage(pending)
        rewrite_partitions, append_partitions = _get_changed_partitions(feed, changes)
        upserts = feed.without_voids(changes).select(*table.columns)
        if rewrite_partitions:
            partitions = rewrite_partitions if table.partitioning else None
            matched = changes.where("stored_in IS NOT NULL")
            retained = feed.untouched(
                warehouse.read(table, partitions), stage(matched.select(*feed.key))
            )
            incoming = upserts.where(_partition_column(feed).isin(rewrite_partitions))
            warehouse.rewrite(table, retained.unionByName(incoming), partitions)
        if append_partitions:
            partitions = append_partitions if table.partitioning else None
            warehouse.append(
                table,
                upserts.where(_partition_column(feed).isin(append_partitions)),
                partitions,
            )


def _partition_column(feed: Feed) -> Column:
    """Return the partition expression, treating an unpartitioned table as a single partition."""
    partitioning = feed.entity.partitioning
    return partitioning.value() if partitioning else lit(0)


def _read_candidate_rows(
    warehouse: Warehouse, feed: Feed, messages: DataFrame, days: Sequence[int]
) -> DataFrame:
    """Read all rows that could match a message key, pruning by partition or date if possible."""
    table = feed.entity.table
    if table.partitioning and set(table.partitioning.source) <= set(feed.key):
        return warehouse.read(table, table.partitioning.values_in(messages))
    target_df = warehouse.read(table)
    return (
        target_df.where(_date_range_predicate(days, feed.day))
        if feed.day
        else target_df
    )


def _date_range_predicate(days: Sequence[int], date_col: str) -> str:
    """Build a SQL predicate covering the given day numbers, for data skipping on sorted files.

    Using one range per year stops a single mistyped date from widening the scan to all dates.
    Out-of-range dates share their day numbers, so they are covered together.
    """
    dates = [day_number_to_date(number) for number in days if number]
    predicates = [f"{date_col} IS NULL"]
    for _, group in groupby(sorted(filter(None, dates)), lambda d: d.year):
        year_dates = list(group)
        predicates.append(
            f"{date_col} BETWEEN DATE '{year_dates[0]}' AND DATE '{year_dates[-1]}'"
        )
    if None in dates:
        predicates.append(f"{date_col} < DATE '{FIRST_PERIOD_YEAR}-01-01'")
        predicates.append(f"{date_col} > DATE '{LAST_PERIOD_YEAR}-12-31'")
    return " OR ".join(predicates)


def _get_pending_changes(
    warehouse: Warehouse, feed: Feed, latest: DataFrame, days: Sequence[int]
) -> DataFrame:
    """Return messages newer than any stored version, with the partitions that hold their key."""
    target_df = _read_candidate_rows(warehouse, feed, latest, days)
    stored_versions = (
        join_null_safe(target_df, latest.select(*feed.key), feed.key, "left_semi")
        .groupBy(*feed.key)
        .agg(
            expr(f"max({_VERSION}) AS stored_version"),
            collect_set(_partition_column(feed)).alias("stored_in"),
        )
    )
    changes = join_null_safe(latest, stored_versions, feed.key, "left")
    changes = changes.where(f"stored_version IS NULL OR stored_version < {_VERSION}")
    return changes.drop("stored_version")


def _exclude_voided(feed: Feed, changes: DataFrame, voids: DataFrame) -> DataFrame:
    """Drop messages older than a void for their key, unless a backfill has restored the row."""
    is_superseded = expr(f"voided_by > {_VERSION} AND stored_in IS NULL")
    void_versions = voids.selectExpr(*feed.key, f"{_VERSION} AS voided_by")
    return join_null_safe(
        changes, void_versions, feed.key, "left_anti", also=is_superseded
    )


def _append_voids(warehouse: Warehouse, feed: Feed, new_voids: DataFrame) -> None:
    if days := feed.entity.voids.partitioning.values_in(new_voids):
        warehouse.append(feed.entity.voids, new_voids, days)


def _get_changed_partitions(
    feed: Feed, changes: DataFrame
) -> tuple[list[int], list[int]]:
    """Return the partitions that need a rewrite and those that only need an append."""
    new_partition = when(~expr(feed.is_void or "false"), _partition_column(feed))
    pairs = changes.select(
        explode_outer("stored_in").alias("left"), new_partition.alias("entered")
    )
    old_partitions, new_partitions = pairs.agg(
        collect_set("left"), collect_set("entered")
    ).first()
    return sorted(old_partitions), sorted(set(new_partitions) - set(old_partitions))


def _merge_and_read(warehouse: Warehouse, input_dir: str, feed: Feed) -> DataFrame:
    ensure_clean_tables(warehouse, input_dir, feed.entity, resuming=FEED_MERGE)
    merge_feeds(warehouse, input_dir, [feed])
    return warehouse.read(feed.entity.table).drop("sent_at")


def pos_merge_feed(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new, late, corrected and voided till lines into silver.pos_transactions."""
    return _merge_and_read(Warehouse(spark, warehouse_dir), input_dir, POS_FEED)


def employees_upsert(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert hires, transfers and raises into silver.employees, keyed by employee ID."""
    return _merge_and_read(Warehouse(spark, warehouse_dir), input_dir, EMPLOYEE_FEED)


def products_upsert(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge launches and price changes into silver.products, by product name."""
    return _merge_and_read(Warehouse(spark, warehouse_dir), input_dir, CATALOG_FEED)
