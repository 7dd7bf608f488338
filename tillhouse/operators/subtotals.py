"""Repeated multi-level aggregation of the same rows as more of them are filtered out."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.operators.placement import estimate_task_count
from tillhouse.storage.scratch import materialize

# Pickle this module by value so that executors only need numpy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target block size. Blocks are aggregated in memory, and an owner's rows are never split across
# blocks, so a large owner can exceed this.
ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class GroupingSpec:
    """Numbered grouping sets (`slicings`) within each `scope`. All include the `owner` column.

    Rows that share a `tag` are filtered out together. Neither scope nor tag may be null. A row's
    size is the sum of its `sized_by` columns, which are a subset of `counts`.
    """

    scope: str
    owner: str
    tag: str
    slicings: Mapping[int, Sequence[str]]
    counts: Sequence[str]
    sized_by: Sequence[str]

    @property
    def labels(self) -> list[str]:
        return sorted({name for key in self.slicings.values() for name in key})

    @property
    def columns(self) -> list[str]:
        return [self.tag, *self.labels, *self.counts]


class Subtotals:
    """Shuffles rows once into materialized blocks, hashed by owner, and aggregates them locally.

    `sizes` holds the row `count` of each scope, or an upper bound on it.
    """

    def __init__(self, df: DataFrame, grouping: GroupingSpec, sizes: DataFrame):
        self._grouping = grouping
        self._sizes = sizes
        scope = grouping.scope
        output_exprs = (
            scope,
            *grouping.labels,
            *grouping.counts,
            "0 AS slicing",
            "0L AS groups",
        )
        self._result = df.selectExpr(*output_exprs).schema.toNullable()

        def serialize_block(block: pa.Table) -> pa.Table:
            pq.write_table(
                block.select(grouping.columns), sink := pa.BufferOutputStream()
            )
            key = block.select([scope, "block"]).slice(0, 1)
            return key.append_column("packed", pa.array([sink.getvalue().to_pybytes()]))

        num_tasks = estimate_task_count(
            df.sparkSession, sizes.agg(F.sum("count")).first()[0] or 0
        )
        partitioned_df = self._in_blocks(df).repartition(num_tasks, scope, "block")
        block_schema = partitioned_df.selectExpr(
            scope, "block", "binary(NULL) AS packed"
        ).schema
        self._blocks = materialize(
            partitioned_df.groupBy(scope, "block").applyInArrow(
                serialize_block, block_schema
            )
        )

    def sums(
        self, scope_filters: DataFrame, changes: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate each grouping set, after adding the counts of the rows in `changes`.

        `scope_filters` lists the scopes to aggregate, each with its remaining `tags` and a
        `min_size`. Smaller groups are only counted: each `slicing` gets a row with null counts
        and their number in `groups`. Groups of size zero are dropped.
        """
        grouping = self._grouping
        output_columns = self._result.names
        blocks = self._blocks.join(scope_filters, grouping.scope)
        if changes is not None:
            join_keys = [grouping.scope, "block"]
            change_list = collect_list(struct(*grouping.columns))
            block_changes = (
                self._in_blocks(changes)
                .groupBy(*join_keys)
                .agg(change_list.alias("changes"))
            )
            blocks = blocks.join(block_changes, join_keys, "left")

        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    if rows := _filter_remaining_rows(grouping, block):
                        totals = _aggregate_groups(
                            grouping, rows, block["min_size"].as_py()
                        )
                        scope = pa.repeat(block[grouping.scope], len(totals))
                        totals = totals.append_column(grouping.scope, scope).select(
                            output_columns
                        )
                        yield from totals.combine_chunks().to_batches()

        return blocks.mapInArrow(aggregate_blocks, self._result)

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        grouping = self._grouping
        block_id = pmod(xxhash64(grouping.owner), ceil(col("count") / ROWS_PER_BLOCK))
        with_sizes = df.join(broadcast(self._sizes), grouping.scope)
        return with_sizes.select(
            grouping.scope, block_id.alias("block"), *grouping.columns
        )


def _filter_remaining_rows(grouping: GroupingSpec, block: pa.StructScalar) -> pa.Table:
    rows = pq.ParquetFile(pa.BufferReader(block["packed"].as_buffer())).read(
        use_threads=False
    )
    if "changes" in block and block["changes"].is_valid:
        changes = pa.Table.from_struct_array(block["changes"].values)
        rows = pa.concat_tables([rows, changes], promote_options="default")
    return rows.filter(pc.is_in(rows[grouping.tag], block["tags"].values))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _aggregate_groups(
    grouping: GroupingSpec, rows: pa.Table, min_size: int
) -> pa.Table:
    labels = {name: rows[name].combine_chunks() for name in grouping.labels}
    codes = {name: _dictionary_encode(labels[name]) for name in labels}
    counts = {name: rows[name].to_numpy().astype(float) for name in grouping.counts}
    row_sizes = sum(counts[name] for name in grouping.sized_by)
    row_indices = np.arange(len(rows))
    group_ids_by_prefix = {(): codes[grouping.owner]}
    results = []
    for grouping_id, key in grouping.slicings.items():
        subkey = tuple(name for name in key if name != grouping.owner)
        for depth, name in enumerate(subkey):
            if subkey[: depth + 1] not in group_ids_by_prefix:
                combined_codes = (
                    group_ids_by_prefix[subkey[:depth]] * len(rows) + codes[name]
                )
                group_ids_by_prefix[subkey[: depth + 1]] = _dictionary_encode(
                    pa.array(combined_codes)
                )
        group_ids = group_ids_by_prefix[subkey]
        sizes = np.bincount(group_ids, row_sizes)
        large_groups = np.flatnonzero(sizes >= max(min_size, 1))
        representative_rows = np.empty(len(sizes), np.int64)
        representative_rows[group_ids] = row_indices
        totals = {
            name: labels[name].take(representative_rows[large_groups]) for name in key
        }
        totals |= {
            name: np.bincount(group_ids, counts[name])[large_groups].astype("i8")
            for name in counts
        }
        totals["groups"] = np.ones(len(large_groups), np.int64)
        for columns in (
            totals,
            {"groups": [np.count_nonzero(sizes) - len(large_groups)]},
        ):
            slicing_column = np.full(len(columns["groups"]), grouping_id, np.int32)
            results.append(pa.table(columns | {"slicing": slicing_column}))
    return pa.concat_tables(results, promote_options="default")
