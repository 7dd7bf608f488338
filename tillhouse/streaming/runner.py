"""Helpers for writing streams to warehouse tables without data loss or duplicates on restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.joins import join_null_safe
from tillhouse.session import defaults
from tillhouse.storage.scratch import temporary_tables
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse

# Defaults that the session config can override. State never expires, so it is kept on disk in
# RocksDB rather than on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings: a processing-time interval such as "5 minutes", or availableNow if unset."""

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = Pace()


def run_stream(
    warehouse: Warehouse,
    target: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> DataFrame:
    """Run the streaming query until it terminates and return the target table.

    The checkpoint is stored in the same warehouse as the table. Spark replays an uncommitted
    micro-batch after a restart, so `write_batch` must be idempotent.
    """
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation", f"{warehouse.location}/checkpoints/{target.full_name}"
        )
        .trigger(**trigger_kwargs)
        .foreachBatch(write_batch)
    )
    warehouse.register(target)
    # A streaming query copies the session config at startup, so the defaults are only needed then.
    with defaults(warehouse.spark, STREAM_SETTINGS):
        query = writer.start()
    query.awaitTermination()
    return warehouse.read(target)


def upsert(
    warehouse: Warehouse,
    table: Table,
    key_columns: Sequence[str],
    updates_df: DataFrame,
    keep: str = "true",
) -> None:
    """Upsert rows by key, deleting keys whose update does not satisfy the `keep` predicate.

    The key must determine the partition, because only the updates' partitions are rewritten.
    """
    warehouse.finish_rewrite(table)
    with temporary_tables(warehouse.spark) as materialize:
        staged_df = materialize(updates_df)
        if partitions := table.partitioning.values_in(staged_df):
            unchanged_df = join_null_safe(
                warehouse.read(table, partitions), staged_df, key_columns, "left_anti"
            )
            warehouse.rewrite(
                table, unchanged_df.unionByName(staged_df.where(keep)), partitions
            )


def replace_rows_by_key(
    warehouse: Warehouse, table: Table, keys_df: DataFrame, replacement_df: DataFrame
) -> None:
    """Replace all rows matching `keys_df` with `replacement_df`, rewriting only changed partitions."""
    warehouse.finish_rewrite(table)
    existing_df = join_null_safe(
        warehouse.read(table), keys_df, keys_df.columns, "left_semi"
    )
    diff_df = existing_df.exceptAll(replacement_df).union(
        replacement_df.exceptAll(existing_df)
    )
    if partitions := table.partitioning.values_in(diff_df):
        unchanged_df = join_null_safe(
            warehouse.read(table, partitions), keys_df, keys_df.columns, "left_anti"
        )
        inserts_df = replacement_df.where(table.partitioning.value().isin(partitions))
        warehouse.rewrite(table, unchanged_df.unionByName(inserts_df), partitions)
