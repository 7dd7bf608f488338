"""A folder of Parquet tables, registered in the Spark catalog."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.session import small_splits
from tillhouse.sources.layouts import to_ddl
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.files import ManagedFolder, HadoopPath
from tillhouse.storage.scratch import new_scratch_location
from tillhouse.storage.tables import Table

log = logging.getLogger(__name__)

# Version key for changes to the whole table rather than a single partition.
WHOLE_TABLE = "all"

# The only update type that does not depend on existing data, so it can follow any unfinished update.
FULL_LOAD = "full load"


class UnfinishedTableError(RuntimeError):
    """A table is missing or partially updated, so reading it would give incorrect results."""


class Warehouse:
    """Manages the tables stored at `<location>/<layer>/<name>`. Assumes a single writer.

    Without a location, the warehouse uses a new scratch folder for the lifetime of the Spark
    application. Tables are tagged with `run_id` so that a restarted job can detect completed work.
    `namespace` prefixes the schema names. It is persisted, so it only needs to be passed once.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        run_id: str | None = None,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.location = HadoopPath(
            spark, location or new_scratch_location(spark)
        ).absolute()
        self.run_id = run_id or uuid4().hex
        namespace_file = HadoopPath(spark, f"{self.location}/_namespace.json")
        stored_namespace = namespace_file.read_json()
        self.catalog = Catalog(spark, namespace or stored_namespace, self.location)
        if self.catalog.namespace != stored_namespace:
            namespace_file.write_json(namespace)

    def folder(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def note(self, table: Table, name: str) -> HadoopPath:
        """Return the path of a table metadata file, which readers ignore and a full load deletes."""
        return HadoopPath(self.spark, f"{self.folder(table)}/_{name}.json")

    def holds(self, table: Table) -> bool:
        """Return whether a full load of the table has completed."""
        return self.note(table, "loaded_by").read_json() is not None

    def finished_in_this_run(self, table: Table) -> bool:
        return self.note(table, "loaded_by").read_json() == self.run_id

    def versions(self, table: Table) -> dict[str, str]:
        """Return version tokens for the table and each partition changed since its full load."""
        return self.note(table, "versions").read_json() or {}

    def unfinished_update(self, table: Table) -> str | None:
        """Return the type of the table's in-progress or interrupted update, if any."""
        return self._pending(table, "update").read_json()

    def require_whole(self, *tables: Table, resuming: str | None = None) -> None:
        """Raise if a table has an unfinished update other than the one the caller is `resuming`."""
        for table in tables:
            if (update_type := self.unfinished_update(table)) not in (None, resuming):
                raise UnfinishedTableError(
                    f"{table.full_name} is in an unfinished {update_type}; wait for it or run it again"
                )

    @contextmanager
    def updating(self, update_type: str, *tables: Table) -> Iterator[None]:
        """Make the tables unavailable to reports and SQL until an update of this type succeeds."""
        if update_type != FULL_LOAD:
            self.require_whole(*tables, resuming=update_type)
        self.catalog.require_free(*tables)
        for table in tables:
            if self.unfinished_update(table) != update_type:
                self._pending(table, "update").write_json(update_type)
            self.catalog.withdraw(table)
        yield
        for table in tables:
            self._pending(table, "update").clear()
            self.register(table)

    def read(self, table: Table, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is empty if nothing was written."""
        return self.scan(table, partitions).select(*table.columns)

    def scan(self, table: Table, partitions: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include the partition column."""
        root = self.folder(table)
        columns = table.stored_columns
        if partitions is None:
            requested_paths = [root]
        else:
            requested_paths = [
                table.partition_folder(root, partition) for partition in partitions
            ]
        paths = [path for path in requested_paths if self._exists(path)]
        if not paths:
            null_columns = [
                f"cast(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            ]
            return self.spark.range(0).limit(0).selectExpr(*null_columns)
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", root)
            .parquet(*paths)
        )

    def invalidate(self, table: Table) -> None:
        """Mark the table as missing until its next full load."""
        self.note(table, "loaded_by").clear()
        self._pending(table).clear()

    def discard(self, table: Table) -> None:
        """Invalidate the table and truncate it if it exists."""
        self.invalidate(table)
        if self._exists(self.folder(table)):
            self.read(table, partitions=[]).write.parquet(
                self.folder(table), mode="overwrite"
            )
            self.register(table)

    def replace(self, table: Table, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the whole table with `df`. If interrupted, the table is treated as missing.

        Pass `gather=False` to skip the shuffle when `df` is already clustered by partition.
        """
        self.catalog.withdraw(table)
        self.invalidate(table)
        self._overwrite_table(table, table.arrange(df, gather))

    def append(
        self, table: Table, df: DataFrame, partitions: Sequence[int] | None
    ) -> None:
        """Append rows that belong to the given partitions, or to an unpartitioned table."""
        self._write_into(table, table.arrange(df), partitions, mode="append")

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Sequence[int]
    ) -> None:
        """Overwrite the partitions present in `df`. If interrupted, the caller must retry."""
        prepared_df = table.arrange(df, gather=len(partitions) > 1)
        self._write_into(table, prepared_df, partitions, mode="overwrite")

    def rewrite(
        self, table: Table, df: DataFrame, partitions: Sequence[int] | None
    ) -> None:
        """Overwrite some partitions, or the whole table, with rows that may be read from the table.

        An interrupted overwrite loses data, so the new rows are first staged and marked as pending,
        which lets `finish_rewrite` retry the overwrite. Rows read from the table are already
        clustered by partition, so they are not shuffled.
        """
        staging = ManagedFolder(self.spark, f"{self.location}/pending", table.full_name)
        prepared_df = table.arrange(df, gather=False)
        self._save(
            table, self._writer(table, prepared_df), staging.location, mode="append"
        )
        self._pending(table).write_json([staging.location, partitions])
        self.finish_rewrite(table)
        staging.remove()

    def finish_rewrite(self, table: Table) -> None:
        """Apply the table's pending rewrite, if any. Call this before modifying a table."""
        if not (pending := self._pending(table).read_json()):
            return
        staging_dir, partitions = pending
        staged_df = self.spark.read.schema(to_ddl(table.stored_columns)).parquet(
            staging_dir
        )
        if partitions is None:
            self._overwrite_table(table, staged_df)
        else:
            self._empty_unstaged(table, staging_dir, partitions)
            self._write_into(table, staged_df, partitions, mode="overwrite")
        self._pending(table).clear()

    def register(self, table: Table) -> None:
        """Register the table's current files in the catalog, unless it has an unfinished update."""
        if not self.unfinished_update(table):
            self.catalog.enter_table(table, self.folder(table))

    def _overwrite_table(self, table: Table, prepared_df: DataFrame) -> None:
        writer = self._writer(table, prepared_df).option(
            "partitionOverwriteMode", "static"
        )
        self._save(table, writer, self.folder(table), mode="overwrite")
        self.register(table)
        self.note(table, "versions").write_json({WHOLE_TABLE: uuid4().hex})
        self.note(table, "loaded_by").write_json(self.run_id)
        log.info("%s: replaced", table.full_name)

    def _empty_unstaged(
        self, table: Table, staging_dir: str, partitions: Sequence[int]
    ) -> None:
        """Truncate partitions with no staged rows, which dynamic partition overwrite would skip."""
        for partition in partitions:
            target_path = table.partition_folder(self.folder(table), partition)
            staged_path = table.partition_folder(staging_dir, partition)
            if self._exists(target_path) and not self._exists(staged_path):
                self.read(table, partitions=[]).write.parquet(
                    target_path, mode="overwrite"
                )

    def _write_into(
        self,
        table: Table,
        prepared_df: DataFrame,
        partitions: Sequence[int] | None,
        mode: str,
    ) -> None:
        new_versions = dict.fromkeys(map(str, partitions or [WHOLE_TABLE]), uuid4().hex)
        self.note(table, "versions").write_json(self.versions(table) | new_versions)
        writer = self._writer(table, prepared_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        # Use a fresh attempt ID: Hadoop commits all finished tasks under an ID, even a killed job's.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid4().int % 2**31
        )
        self._save(table, writer, self.folder(table), mode)
        if not self.unfinished_update(table):
            self.catalog.enter_changes(table, self.folder(table), partitions)
        log.info("%s: %s %s", table.full_name, mode, partitions or "")

    @staticmethod
    def _writer(table: Table, prepared_df: DataFrame) -> DataFrameWriter:
        return prepared_df.write.partitionBy(table.partition_columns)

    def _save(
        self, table: Table, writer: DataFrameWriter, path: str, mode: str
    ) -> None:
        """Write Parquet. Partitioned writes use small splits, as each task first sorts its input."""
        with small_splits(self.spark) if table.partitioning else nullcontext():
            writer.parquet(path, mode=mode, compression="zstd")

    def _pending(self, table: Table, operation: str = "rewrite") -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.location}/pending/{table.full_name}.{operation}.json"
        )

    def _exists(self, location: str) -> bool:
        return HadoopPath(self.spark, location).exists()
