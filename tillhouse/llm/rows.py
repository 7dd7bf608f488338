"""Helpers for deduplicating, joining, ordering and sampling operator input rows."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    isnotnull,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.ordered import OrderedGroups, RunningTotal

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_id(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Select the id and `columns` with one row per id, for operators whose output is keyed by id.

    Rows with a null id are dropped. Among duplicates, the first row ordered by `columns` is kept
    (ascending, nulls last). Ids are checked first to avoid shuffling full rows if they are unique.
    """
    df = df.select(col(id_column).cast("long"), *columns).where(isnotnull(id_column))
    if df.groupBy(id_column).count().where("count > 1").isEmpty():
        return df
    return keep_first(df, [id_column], [asc_nulls_last(name) for name in columns])


def join_by_id(docs: DataFrame, attributes: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to a narrow attribute table on their first column, without sorting the texts.

    The attributes grow with the corpus, so they are never broadcast. In the shuffle hash join, each
    task builds on its partition of them, which is tiny relative to the texts that it streams.
    """
    return docs.join(attributes.hint("shuffle_hash"), docs.columns[0], how)


def with_write_order(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from a Parquet table and add `step`, the 1-based row number in write order.

    Spark reads the files of a sorted table in arbitrary order. This recovers each row's position
    without shuffling the rows. `step` is null for rows that were not read from Parquet files.
    """
    try:
        meta = df.metadataColumn("_metadata")
        indexed = df.select(
            *columns, meta.file_path.alias("file"), meta.row_index.alias("row")
        )
    except AnalysisException:
        return df.select(*columns, lit(None).cast("long").alias("step"))
    row_counts = indexed.groupBy("file").agg(expr("max(row) + 1 AS size"))
    # Sort by length first, since the task number in a file name can exceed its zero padding.
    files = OrderedGroups.of(row_counts, [], [length("file"), "file"])
    # Safe to broadcast: one row per file, no more than Spark already holds to plan the scan.
    totals = broadcast(files.with_columns(total=RunningTotal("size")).rows)
    return indexed.join(totals, "file").select(
        *columns, expr("total - size + row + 1 AS step")
    )


def deterministic_random(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing a unique key, prefiltering to keep the sort small."""
    oversampled = df.where(
        deterministic_random(*keys) * df.count() < 2 * max_rows + 100
    )
    return oversampled.orderBy(deterministic_random(*keys), *keys).limit(max_rows)
