"""Partitioning helpers that let a single shuffle serve both grouping and writing."""

import json
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    from_json,
    inline,
    lit,
    pmod,
    xxhash64,
)

# This many transaction lines fit in a task's memory, even when the task sorts them twice.
MAX_ROWS_PER_TASK = 500_000

# Fewer rows do not justify the overhead of a separate task and its output files.
MIN_ROWS_PER_TASK = 50_000

# Holds each row's partition ID. Grouping by keys that include it needs no additional shuffle.
TASK_COLUMN = "_task"


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that fits each task in memory and uses all cores when worthwhile."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(ceil(row_count / MAX_ROWS_PER_TASK), parallelism, 1)


def overfills_task(row_count: int) -> bool:
    return row_count > MAX_ROWS_PER_TASK


def has_skewed_key(df: DataFrame, key_cols: Sequence[str], row_count: int) -> bool:
    """Return whether any key may exceed the per-task row limit. Only counts are shuffled."""
    if not overfills_task(row_count):
        return False
    num_buckets = 4 * estimate_task_count(df.sparkSession, row_count)
    bucket_sizes = df.groupBy(pmod(xxhash64(*key_cols), num_buckets)).count()
    return overfills_task(bucket_sizes.agg(F.max("count")).first()[0])


def repartition_in_order(
    df: DataFrame,
    key_cols: Sequence[str],
    group: Column,
    group_sizes: Mapping[int, int],
) -> DataFrame:
    """Repartition into evenly sized partitions of consecutive groups, and add `TASK_COLUMN`.

    `group` must be determined by the key. `group_sizes` maps each group to its row count and is
    broadcast, so the number of groups must be bounded. A large group spans several partitions, but
    rows with the same key stay together.
    """
    group_ranges, row_count = [], 0
    for group_id, size in sorted(group_sizes.items()):
        group_ranges.append({"_group": group_id, "_start": row_count, "_size": size})
        row_count += size
    ranges_array = from_json(
        lit(json.dumps(group_ranges)),
        "array<struct<_group: int, _start: bigint, _size: bigint>>",
    )
    lookup = df.sparkSession.range(1, numPartitions=1).select(inline(ranges_array))
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    position = col("_start") + pmod(xxhash64(*key_cols), col("_size"))
    task_id = floor(position / (row_count // num_tasks + 1)).cast("int")
    joined = df.join(broadcast(lookup), group == col("_group"), "left")
    return joined.select(*df.columns, task_id.alias(TASK_COLUMN)).repartitionById(
        num_tasks, col(TASK_COLUMN)
    )
