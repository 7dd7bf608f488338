"""Predict product categories from name tokens, brand and price using naive Bayes.

The model is count-based, so a product's own contribution can be subtracted exactly. This
leave-one-out scoring prevents an incorrect label from reinforcing itself.

The prediction is the highest-scoring of all categories. A product is scored against every category
that contains one of its tokens or its brand. The remaining scores depend only on category size and
price band, so the best of those categories are computed once per band.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    monotonically_increasing_id,
    nullif,
    row_number,
    split,
    zeroifnull,
)

from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.dataset import RetailData
from tillhouse.storage.scratch import materialize

MIN_LABELED = 20

# Feature counts are smoothed with this many pseudo-products, distributed like the whole catalog.
PRIOR_PRODUCTS = 4


def _count_by_category(df: DataFrame, *feature_cols: str) -> DataFrame:
    """Count labeled rows per `candidate` category and feature value, as column `seen`."""
    labeled = df.dropna(subset=["label", *feature_cols]).withColumnRenamed(
        "label", "candidate"
    )
    return labeled.groupBy("candidate", *feature_cols).agg(count("*").alias("seen"))


def _log_evidence(own: Column | int) -> Column:
    likelihood = zeroifnull(col("seen") - own) / (col("size") - own)
    return log1p(likelihood * col("others") / PRIOR_PRODUCTS)


def _score(own: Column | int, from_words: Column | int) -> Column:
    """Score rows joined to price band counts. Rounding stops summation order from breaking ties."""
    return F.round(log(col("size") - own) + _log_evidence(own) + from_words, 9)


def _get_fallback_candidates(
    products: DataFrame, category_sizes: DataFrame, band_counts: DataFrame
) -> DataFrame:
    """Pair each product with every `candidate` that can rank first without a token or brand match.

    These are the two largest categories and the top two in its price band. Two of each are needed
    because leaving the product out may drop its own category from first place.
    """
    largest = [
        row.candidate
        for row in category_sizes.orderBy(desc("size"), "candidate").take(2)
    ]
    group_cols = ["band", "others"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        _score(own=0, from_words=0).desc(), "candidate"
    )
    top_per_band = (
        join_null_safe(band_counts, category_sizes, ["candidate"])
        .join(products.select(*group_cols).distinct(), "band")
        .withColumn("place", row_number().over(rank_window))
        .where("place <= 2")
        .select(*group_cols, "candidate")
    )
    # Price bands are log2 buckets, so this is small enough to broadcast for any catalog.
    band_candidates = products.join(broadcast(top_per_band), group_cols)
    return band_candidates.unionByName(
        products.withColumn("candidate", explode(lit(largest)))
    )


def _predict_categories(products: DataFrame, labeled_count: int) -> DataFrame:
    other_count = labeled_count - col("label").isNotNull().cast("int")
    products = products.withColumns(
        {"band": floor(log2("price")), "others": other_count}
    )
    product_cols = ["serial", "label", "band", "others"]
    tokens = coalesce(split("product_name", r"\s+"), array())
    feature = explode(array_compact(array_union(tokens, array("brand"))))
    features = products.select(*product_cols, feature.alias("clue"))
    category_sizes = materialize(
        _count_by_category(products).withColumnRenamed("seen", "size")
    )
    band_counts = _count_by_category(products, "band")

    own_count = col("label").eqNullSafe(col("candidate")).cast("int")
    matches = join_null_safe(
        features, materialize(_count_by_category(features, "clue")), ["clue"]
    )
    fallbacks = _get_fallback_candidates(
        products.select(*product_cols), category_sizes, band_counts
    )
    candidates = matches.unionByName(fallbacks, allowMissingColumns=True)
    token_scores = (
        join_null_safe(candidates, category_sizes, ["candidate"])
        .where(col("size") > own_count)
        .groupBy(*product_cols, "candidate", "size")
        .agg(F.sum(_log_evidence(own_count)).alias("from_words"))
    )
    with_band_counts = join_null_safe(
        token_scores, band_counts, ["band", "candidate"], "left"
    )
    scores = with_band_counts.withColumn("score", _score(own_count, col("from_words")))
    predictions = keep_first(scores, ["serial"], [desc("score"), "candidate"])
    return predictions.selectExpr("serial", "candidate AS predicted_category")


def fill_categories(products: DataFrame) -> DataFrame:
    """Predict a category for each product and use it to impute missing categories."""
    label = nullif("category", lit(""))
    products = materialize(
        products.withColumns({"label": label, "serial": monotonically_increasing_id()})
    )
    labeled_count = products.dropna(subset="label").count()
    if labeled_count < MIN_LABELED:
        predictions = products.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        predictions = products.join(
            _predict_categories(products, labeled_count), "serial"
        )
    return predictions.select(
        "product_name",
        "product_id",
        "category",
        "predicted_category",
        coalesce("label", "predicted_category").alias("filled_category"),
    )


def product_category_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing categories and include predictions to expose possibly mislabeled products."""
    return fill_categories(RetailData(spark, input_dir).products())
