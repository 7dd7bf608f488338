"""Materialized summary tables, refreshed incrementally from changed source partitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import period_day_numbers, period_of_day_number
from tillhouse.operators.joins import join_null_safe
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import WHOLE_TABLE, Warehouse


@dataclass(frozen=True)
class DerivedTable:
    """A table computed partition by partition from `source`.

    Each partition depends on the matching source partition, or on that month's daily partitions.
    `compute` receives the source rows, followed by each of the `lookups` tables in full.
    """

    table: Table
    compute: Callable[..., DataFrame]
    source: Table
    lookups: tuple[Table, ...] = ()

    def is_current(self, warehouse: Warehouse) -> bool:
        """Return whether the table is up to date with its source and lookup tables."""
        return warehouse.note(self.table, "derived_from").read_json() == self._versions(
            warehouse
        )

    def catch_up(self, warehouse: Warehouse, among: DataFrame | None = None) -> None:
        """Apply all upstream changes since the last refresh, regardless of which job made them.

        A caller that made all the changes itself can pass the affected keys as `among`. Upstream
        versions are recorded last, so an interrupted refresh only causes repeated work.
        """
        warehouse.finish_rewrite(self.source)
        warehouse.finish_rewrite(self.table)
        versions_file = warehouse.note(self.table, "derived_from")
        previous_versions, previous_lookup_versions = versions_file.read_json() or (
            {},
            None,
        )
        current_versions, current_lookup_versions = self._versions(warehouse)
        changed_partitions = {
            part for part, _ in previous_versions.items() ^ current_versions.items()
        }

        if (
            WHOLE_TABLE in changed_partitions
            or previous_lookup_versions != current_lookup_versions
        ):
            warehouse.replace(
                self.table, self._rows(warehouse, warehouse.read(self.source))
            )
        elif changed_partitions:
            self._restate(warehouse, sorted(map(int, changed_partitions)), among)
        else:
            warehouse.register(self.table)
        versions_file.write_json([current_versions, current_lookup_versions])

    def _versions(self, warehouse: Warehouse) -> list:
        warehouse.require_whole(self.source, *self.lookups)
        return [
            warehouse.versions(self.source),
            [*map(warehouse.versions, self.lookups)],
        ]

    def _restate(
        self,
        warehouse: Warehouse,
        changed_partitions: list[int],
        among: DataFrame | None,
    ) -> None:
        target_partitions = source_partitions = changed_partitions
        if self.source.partition_columns != self.table.partition_columns:
            target_partitions = sorted(
                set(map(period_of_day_number, changed_partitions))
            )
            source_partitions = [
                day
                for period in target_partitions
                for day in period_day_numbers(period)
            ]
        source_df = warehouse.read(self.source, source_partitions)
        unchanged_df = warehouse.read(self.table, [])
        if among:
            source_df = join_null_safe(source_df, among, among.columns, "left_semi")
            existing_df = warehouse.read(self.table, target_partitions)
            unchanged_df = join_null_safe(
                existing_df, among, among.columns, "left_anti"
            )
        warehouse.rewrite(
            self.table,
            unchanged_df.unionByName(self._rows(warehouse, source_df)),
            target_partitions,
        )

    def _rows(self, warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
        return self.compute(source_df, *map(warehouse.read, self.lookups))
