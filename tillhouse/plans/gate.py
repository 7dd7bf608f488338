"""Validation of a full delivery before it overwrites the published warehouse."""

import logging
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.plans import gold, silver
from tillhouse.plans.cleaning import ENTITIES, Entity
from tillhouse.plans.views import VIEWS
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.layouts import Layout
from tillhouse.storage.scratch import temporary_tables
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MIN_CLEAN_PERCENT = 50
VALIDATION_RESULT_SCHEMA = """table_name string, raw_rows bigint, clean_rows bigint, rows_before bigint,
    passed boolean, published boolean, rows_after bigint"""


class _RowCounts(NamedTuple):
    raw: int
    clean: int
    before: int

    def suffice(self, min_percent: float) -> bool:
        min_rows = Fraction(str(min_percent)) / 100 * max(self.raw, self.before)
        return self.clean >= max(min_rows, 1)


def validate_and_publish(
    warehouse: Warehouse,
    read_raw: Callable[[Layout], DataFrame],
    min_percent: float = MIN_CLEAN_PERCENT,
) -> DataFrame:
    """Validate the tables from `read_raw`, publish them if all pass, and return a result per table.

    A table passes if its clean row count is nonzero and at least `min_percent` of both its raw and
    its currently published row counts. Clean rows are staged in temporary tables, and nothing is
    overwritten unless all three tables pass.
    """
    spark = warehouse.spark
    with temporary_tables(spark) as write_temp_table:

        def stage_entity(entity: Entity) -> tuple[DataFrame, _RowCounts]:
            raw_df = read_raw(entity.layout)
            clean_df = write_temp_table(entity.clean_for_storing(raw_df))
            rows_before = (
                warehouse.read(entity.table).count()
                if warehouse.holds(entity.table)
                else 0
            )
            return clean_df, _RowCounts(raw_df.count(), clean_df.count(), rows_before)

        staged_dfs, row_counts = zip(*map_concurrently(spark, stage_entity, ENTITIES))
        checks = [counts.suffice(min_percent) for counts in row_counts]
        if published := all(checks):
            warehouse.catalog.require_free(*VIEWS)
            with silver.reload_transaction(warehouse, *ENTITIES):
                writes = zip(ENTITIES, staged_dfs)
                map_concurrently(
                    spark, lambda args: silver.replace(warehouse, *args), writes
                )
            gold.publish(warehouse)
        else:
            failed_tables = [
                entity.name for entity, passed in zip(ENTITIES, checks) if not passed
            ]
            log.warning(
                "delivery held back: too few clean rows in %s", ", ".join(failed_tables)
            )
    results = [
        (
            entity.name,
            *counts,
            passed,
            published,
            counts.clean if published else counts.before,
        )
        for entity, counts, passed in zip(ENTITIES, row_counts, checks)
    ]
    return spark.createDataFrame(results, VALIDATION_RESULT_SCHEMA)


def warehouse_gated_publish(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    min_percent: float = MIN_CLEAN_PERCENT,
) -> DataFrame:
    """Run `validate_and_publish` on the raw tables, then the CSV files, and return the results."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = InputFolder(spark, input_dir)
    readers = [inputs.raw, lambda layout: inputs.delivery(layout).accepted]
    return union_all(
        validate_and_publish(warehouse, read_raw, min_percent).selectExpr(
            f"{delivery_no} AS delivery", "*"
        )
        for delivery_no, read_raw in enumerate(readers, start=1)
    )
