"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

A regular basket's pairs are generated within one task. Oversized baskets, such as those caused by a
placeholder receipt number, are handled separately:

* Two items that share n baskets also share one that is among the n - 1 largest of neither. Each
  item's n - 1 largest oversized baskets are therefore deferred, and only checked afterwards for
  candidate pairs found elsewhere. A single oversized basket thus generates no pairs on its own.
* The rest of each oversized basket is split into blocks, and block pairs are spread across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_null_safe, join_salted, union_all
from tillhouse.operators.placement import estimate_task_count
from tillhouse.storage.scratch import materialize

BLOCK_SIZE = 128
PAIR_COLUMNS = ["item_a", "item_b"]


def compute_basket_sizes(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Materialize a small `count` by `size` histogram, with `basket` set for oversized baskets."""
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    oversized_basket = when(col("size") > block_size, col("basket"))
    return materialize(sizes.groupBy(oversized_basket.alias("basket"), "size").count())


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    block_size: int = BLOCK_SIZE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return (item_a, item_b, baskets) for each frequent pair, with item_a < item_b.

    `basket_items` must hold distinct non-null (basket, item) rows. It is read several times, so it
    should be materialized. Items in fewer than `min_baskets` baskets cannot form a frequent pair and
    are pruned first. Pass `sizes` to reuse a `compute_basket_sizes` result for the same input and
    block size.
    """
    if sizes is None:
        sizes = compute_basket_sizes(basket_items, block_size)
    row_count, max_size = (
        sizes.selectExpr("sum(size * count)", "max(size)").fillna(0).first()
    )
    oversized = sizes.where(col("size") > block_size).drop("count")
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_baskets)
    )
    basket_items = join_salted(
        basket_items, frequent_items, ["item"], "basket", "left_semi"
    )
    if has_oversized := max_size > block_size:
        basket_items = materialize(basket_items)
    regular_rows = join_null_safe(basket_items, oversized, ["basket"], "left_anti")
    # Rows arrive partitioned by item, so a map-side aggregation would sort them all and combine few.
    by_basket = regular_rows.repartition(
        estimate_task_count(basket_items.sparkSession, row_count), "basket"
    )
    pairs = _generate_pairs_within_blocks(
        by_basket.groupBy("basket").agg(collect_list("item").alias("items"))
    )
    if not has_oversized:
        return _count_pairs(pairs).where(col("baskets") >= min_baskets)

    oversized_rows = materialize(
        join_salted(basket_items, oversized, ["basket"], "item")
    )
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = materialize(
        oversized_rows.select(
            "basket", "item", row_number().over(largest_first).alias("place")
        )
        .where(col("place") < min_baskets)
        .drop("place")
    )
    remaining = materialize(
        oversized_rows.join(deferred, ["basket", "item"], "left_anti")
    )
    candidates = materialize(
        _count_pairs(
            pairs.unionByName(_generate_blockwise_pairs(remaining, block_size))
        )
    )
    return (
        candidates.unionByName(
            _count_pairs(_count_missed_baskets(candidates, deferred, oversized_rows))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
        .where(col("baskets") >= min_baskets)
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(count("*").alias("baskets"))


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(explode("items").alias("item_a"), "items")
    return exploded.select("item_a", explode("items").alias("item_b")).where(
        "item_a < item_b"
    )


def _generate_blockwise_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = materialize(
        join_null_safe(basket_items, block_counts, ["basket"])
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    replicated = blocks.where("block < blocks - 1").selectExpr(
        "basket",
        "explode(sequence(block + 1, blocks - 1)) AS block",
        "items AS earlier_items",
    )
    # Force a sort-merge join: Spark's size estimate ignores the copies, so it might broadcast them.
    cross_block_pairs = (
        replicated.join(blocks.hint("merge"), ["basket", "block"])
        .hint("rebalance")
        .selectExpr("explode(earlier_items) AS one", "items")
        .selectExpr("one", "explode(items) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )
    return _generate_pairs_within_blocks(blocks).unionByName(cross_block_pairs)


def _count_missed_baskets(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket in which either item was deferred."""
    return union_all(
        candidates.join(deferred.withColumnRenamed("item", deferred_col), deferred_col)
        .join(
            basket_items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        .select(*PAIR_COLUMNS, "basket")
        for deferred_col, other_col in (PAIR_COLUMNS, reversed(PAIR_COLUMNS))
    ).distinct()
