"""Null-safe, salted and as-of joins, and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, pmod, xxhash64


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on `key_cols` with null-safe equality, keeping the left side's key columns.

    Also use this join for skewed keys. Adaptive query execution (AQE) splits a skewed partition only
    if both sides come directly from a shuffle whose partitioning is not needed downstream. Null-safe
    keys are hashed differently from grouping keys, so that holds even right before or after an
    aggregation on the same key. Spark still broadcasts a side that is below the broadcast threshold.
    """
    aliases = {name: f"_right_{name}" for name in key_cols}
    keys_match = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        keys_match if also is None else keys_match & also,
        how,
    )
    return joined.drop(*aliases.values())


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left `join_null_safe`, salted to spread each key across all partitions.

    The salt is a hash of the `salt_by` column. Lookup rows are replicated only for the salts that
    occur with their key, so rare keys add no rows. This does not depend on AQE. `df` is read twice,
    so it should be materialized.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), num_salts))
    replicated = join_null_safe(
        salted.select(*key_cols, "_salt").distinct(), lookup, key_cols
    )
    return join_null_safe(salted, replicated, [*key_cols, "_salt"], how).drop("_salt")


def join_as_of(
    facts: DataFrame, changes: DataFrame, key_cols: Sequence[str], day: str, value: str
) -> DataFrame:
    """Add to each fact the value in effect for its key as of `day`, or null if there is none.

    `changes` holds the key, `first_day` and the value, with at most one row per key and day. A null
    `first_day` means no lower bound. Comparisons per fact are thus bounded by the number of days.
    """
    window = Window.partitionBy(*key_cols).orderBy("first_day")
    intervals = (
        changes.withColumn("_before", lag(value).over(window))
        .where(~col(value).eqNullSafe(col("_before")))
        .select(
            *key_cols,
            value,
            "first_day",
            lead("first_day").over(window).alias("end_day"),
        )
    )
    in_range = expr(
        f"{day} >= coalesce(first_day, {day}) AND (end_day IS NULL OR {day} < end_day)"
    )
    return join_null_safe(facts, intervals, key_cols, "left", also=in_range).drop(
        "first_day", "end_day"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
