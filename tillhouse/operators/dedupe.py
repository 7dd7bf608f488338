"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last


def keep_first(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return the first row per key, by default ordered by all other columns ascending, nulls first.

    Spark optimizes this pattern into a window group limit that also runs before the shuffle, so a
    heavily duplicated key shuffles only one row per task. The ordering must break all ties between
    distinct rows, or a retried task might pick a different one.
    """
    order_by = order_by or [name for name in df.columns if name not in key_cols]
    if not order_by:
        return df.distinct()
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key, treating a null version as the oldest."""
    return keep_first(df, key_cols, [desc_nulls_last(name) for name in version_cols])
