"""Add-on recommendations based on basket co-occurrence, with best sellers as a fallback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, row_number

from tillhouse.models.propensity import HOLDOUT_START_DATE
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.cleaning import LINES
from tillhouse.plans.dataset import RetailData
from tillhouse.reports.products import PAIR_MIN_BASKETS, get_basket_items
from tillhouse.storage.scratch import materialize

NUM_SUGGESTIONS = 5


def suggest_add_ons(
    lines: DataFrame,
    holdout_start: date = HOLDOUT_START_DATE,
    top_k: int = NUM_SUGGESTIONS,
) -> DataFrame:
    """Return the top add-ons for every product sold before `holdout_start`.

    Co-occurrence in only one or two baskets is mostly noise and predicts no better than popularity.
    """
    basket_items = materialize(
        get_basket_items(lines.where(col("sale_date") < holdout_start))
    )
    popularity = materialize(
        basket_items.groupBy("item").agg(count("*").alias("popularity"))
    )
    # Take one extra, since a best seller cannot be its own add-on.
    top_items = popularity.orderBy(desc("popularity"), "item").take(top_k + 1)
    best_sellers = lit([row.item for row in top_items]).cast("array<bigint>")

    fallbacks = popularity.select(
        col("item").alias("product_id"),
        explode(best_sellers).alias("item"),
        lit(0).alias("baskets"),
    )
    cooccurrences = find_frequent_pairs(basket_items, PAIR_MIN_BASKETS).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (product_id, item)", "baskets"
    )
    candidates = (
        cooccurrences.unionByName(fallbacks.where("product_id <> item"))
        .groupBy("product_id", "item")
        .agg(F.max("baskets").alias("baskets"))
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("baskets"), desc("popularity"), "item"
    )
    return (
        join_null_safe(candidates, popularity, ["item"])
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
        .selectExpr("product_id", "place", "item AS suggested_product_id")
    )


def add_on_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return five add-on products for a seller to suggest with each product."""
    return suggest_add_ons(RetailData(spark, input_dir).lines(*LINES.key, "is_return"))
