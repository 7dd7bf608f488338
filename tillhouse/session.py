"""Spark session setup and tuning for the warehouse. The jobs also run on any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import HadoopPath

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing costs far more than opening a file, so even small inputs are worth splitting up.
    "spark.sql.files.openCostInBytes": "256k",
    # The jobs share most of their stages, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed input expands about tenfold before a sort and should still fit in memory.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 32 * 1024**2
MAX_SHUFFLE_PARTITIONS = 200_000
SHUFFLE_BYTES_PER_TASK = "256m"

# About a million till lines in Parquet, which one task can sort without spilling.
SORTABLE_FILE_BYTES = 16 * 1024**2
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# A join or aggregation task may hold two copies of its rows.
SMALL_TASK_BYTES = SORTABLE_FILE_BYTES // 2
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. `settings` extend or override the defaults."""
    builder = SparkSession.builder.appName("tillhouse")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def small_splits(
    spark: SparkSession, max_bytes: int = SORTABLE_FILE_BYTES
) -> Iterator[None]:
    """Temporarily cap the input split size at `max_bytes`, for actions that sort their input."""
    digits, unit = re.match(
        r"\s*(\d+)(\w?)", spark.conf.get(MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    if int(digits) * 1024 ** "bkmgtp".index(unit) <= max_bytes:
        yield
        return
    previous_value = spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, str(max_bytes))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, previous_value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the task count with the input size, for sorting or aggregating `rows`.

    Applies `small_splits`, raises the shuffle partition count to match the size of the source
    files, and limits adaptive query execution (AQE) coalescing so that partitions stay small.
    """
    spark = rows.sparkSession
    target_partitions = min(
        _estimate_source_bytes(rows) // SMALL_TASK_BYTES, MAX_SHUFFLE_PARTITIONS
    )
    overrides = {
        SHUFFLE_PARTITIONS_KEY: max(
            target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
    }
    previous_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, size in overrides.items():
            spark.conf.set(key, str(size))
        with small_splits(spark, SMALL_TASK_BYTES):
            yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the input size from plan statistics, ignoring sources of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(size for size in sizes if size != default_size)


def tune_shuffle_partitions(spark: SparkSession, input_dir: str) -> None:
    """Derive the default shuffle partition count from the input size; AQE coalesces small ones."""
    target_partitions = (
        HadoopPath(spark, input_dir).size() // INPUT_BYTES_PER_SHUFFLE_PARTITION
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(target_partitions, MAX_SHUFFLE_PARTITIONS),
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    set_if_unset(spark, shuffle_settings)
