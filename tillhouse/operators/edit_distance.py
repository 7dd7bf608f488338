"""Similarity self-join for strings within edit distance 2, without an all-pairs comparison.

Each string is split into segments. Two edits affect at most two of them, the gaps (`first_hole` and
`second_hole`), so a similar string is identical outside the gaps, apart from an offset due to their
change in length. Strings are therefore bucketed by a signature of the text outside each possible
pair of gaps, and compared only within a bucket.

If a bucket is too large to compare pairwise, as with serial numbers after a long common prefix, its
gaps are split further, until they are one character wide and a shared signature almost guarantees a
match. The result is exact: no pair is missed and no string is truncated.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from tillhouse.operators.joins import join_null_safe, union_all
from tillhouse.storage.scratch import materialize

MAX_EDITS = 2
SPLITS_PER_PASS = 4
BUCKET_SPLIT_THRESHOLD = 128

# Possible length changes of the first and second gap, from the shorter string of a pair to the
# other. A deletion followed by an insertion is covered by symmetry.
_LENGTH_DELTAS = ((0, 0), (1, -1), (0, 1), (1, 0), (1, 1))
_IS_SHORTER_TEXT = "first_growth = 0 AND second_growth = 0"


def find_similar_pairs(
    df: DataFrame,
    text_col: str,
    within: Sequence[str] = (),
    split_threshold: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return (*within, text_a, text_b, edits) for matches in each `within` group, text_a < text_b."""
    texts = df.select(*within, col(text_col).alias("text")).dropna()
    entries = (
        materialize(texts.withColumn("serial", monotonically_increasing_id()))
        .select(
            "*", _explode_pairs(_LENGTH_DELTAS).alias("first_growth", "second_growth")
        )
        .selectExpr("*", "bigint(length(text) - first_growth - second_growth) AS size")
        .where("size >= 0")
        .selectExpr("*", "0L AS first_hole", "0L AS second_hole")
    )
    matches, num_segments = [], 1
    while not matches or not entries.isEmpty():
        num_segments *= SPLITS_PER_PASS
        hashed = _split_gaps(entries, num_segments).withColumn(
            "signature", _signature(within, num_segments)
        )
        candidates = materialize(
            _filter_candidate_entries(hashed, num_segments, split_threshold)
        )
        matches.append(_verify_candidates(candidates.where("NOT crowded"), within))
        entries = candidates.where("crowded").drop("signature", "crowded")
    return union_all(matches).distinct()


def _explode_pairs(pairs: Sequence[tuple[int, int]]) -> Column:
    return expr(f"inline(array({', '.join(f'struct({a}, {b})' for a, b in pairs)}))")


def _start(segment: str, num_segments: int) -> str:
    """Return SQL for a segment's start offset. One extra position covers appended characters."""
    return f"(({segment}) * (size + 1) div {num_segments})"


def _split_gaps(entries: DataFrame, num_segments: int) -> DataFrame:
    """Split both gaps and emit one entry per combination of their non-empty parts.

    Materialized entries compress very well, so they are rebalanced before being exploded.
    """
    parts = _explode_pairs(list(product(range(SPLITS_PER_PASS), repeat=2)))
    not_empty = " AND ".join(
        f"{_start(gap_col, num_segments)} < {_start(f'{gap_col} + 1', num_segments)}"
        for gap_col in ("first_hole", "second_hole")
    )
    return (
        entries.hint("rebalance", "serial")
        .select("*", parts.alias("first_part", "second_part"))
        .withColumn("first_hole", expr(f"first_hole * {SPLITS_PER_PASS} + first_part"))
        .withColumn(
            "second_hole", expr(f"second_hole * {SPLITS_PER_PASS} + second_part")
        )
        .where(f"first_hole <= second_hole AND {not_empty}")
        .drop("first_part", "second_part")
    )


def _signature(within: Sequence[str], num_segments: int) -> Column:
    first_start = _start("first_hole", num_segments)
    first_end = _start("first_hole + 1", num_segments)
    second_start = _start("second_hole", num_segments)
    second_end = _start("second_hole + 1", num_segments)
    outside_gaps = (
        f"left(text, {first_start})",
        f"substr(text, {first_end} + first_growth + 1, {second_start} - {first_end})",
        f"substr(text, {second_end} + first_growth + second_growth + 1)",
    )
    return xxhash64(
        *within, "size", "first_hole", "second_hole", *map(expr, outside_gaps)
    )


def _filter_candidate_entries(
    entries: DataFrame, num_segments: int, split_threshold: int
) -> DataFrame:
    """Keep entries whose bucket can produce a pair, flagging those that need further splitting."""
    buckets = materialize(
        entries.groupBy("signature")
        .agg(
            expr(
                f"any({_IS_SHORTER_TEXT}) AND min(serial) < max(serial) AS gives_pairs"
            ),
            expr(
                f"count(*) > {split_threshold} AND max(size) >= {num_segments} AS crowded"
            ),
        )
        .where("gives_pairs")
        .drop("gives_pairs")
    )
    return join_null_safe(entries, buckets, ["signature"])


def _verify_candidates(entries: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the matches confirmed by Levenshtein distance, comparing each pair once per bucket."""
    key_cols = ["signature", *within]
    texts = entries.groupBy(*key_cols, "text").agg(
        expr(f"any({_IS_SHORTER_TEXT}) AS is_shorter")
    )
    shorter = texts.where("is_shorter").selectExpr(*key_cols, "text AS other")
    return (
        texts.join(shorter, key_cols)
        .where("NOT is_shorter OR text < other")
        .selectExpr(
            *within,
            "least(text, other) AS text_a",
            "greatest(text, other) AS text_b",
            f"levenshtein(text, other, {MAX_EDITS}) AS edits",
        )
        .where("edits > 0")
    )
