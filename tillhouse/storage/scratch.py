"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage and survives executor loss. It also gives Spark accurate size
statistics, so downstream joins are broadcast exactly when that is safe.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import defaults
from tillhouse.storage.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_run_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to the temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    if parent not in _run_folders:
        folder = ManagedFolder(spark, parent, "tillhouse")
        folder.remove_at_exit()
        _run_folders[parent] = folder.location
    return _run_folders[parent]


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the Spark application exits."""
    return f"{_get_run_folder(spark)}/{uuid4().hex}"


def _write_and_read_back(
    spark: SparkSession, folder: str, rows: DataFrame
) -> DataFrame:
    location = f"{folder}/{uuid4().hex}"
    with defaults(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back, so they are computed only once."""
    return _write_and_read_back(
        rows.sparkSession, _get_run_folder(rows.sparkSession), rows
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose tables are deleted when the context exits.

    This keeps long-running streams from accumulating scratch data. Rows are read back through
    `spark`, which detaches a micro-batch from its stream's session settings.
    """
    folder = ManagedFolder(spark, _get_run_folder(spark), "temporary")
    try:
        yield partial(_write_and_read_back, spark, folder.location)
    finally:
        folder.remove()


class IterativeMaterializer:
    """Materializes one DataFrame per iteration, then deletes the previous iteration's table."""

    def __init__(self):
        self._folder: ManagedFolder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = ManagedFolder(spark, _get_run_folder(spark), "pass")
        materialized_df = _write_and_read_back(spark, self._folder.location, rows)
        if previous_folder:
            previous_folder.remove()
        return materialized_df
