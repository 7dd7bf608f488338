"""Product catalog audits: ids dropped in cleaning, near-duplicate names, and POS mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tillhouse.functions.kpis import totals
from tillhouse.functions.ratios import AMOUNT_TYPE
from tillhouse.operators.edit_distance import find_similar_pairs
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.cleaning import PRODUCTS
from tillhouse.plans.dataset import RetailData
from tillhouse.storage.scratch import materialize

# Product attributes denormalized onto POS lines, mapped to their mismatch count columns.
MISMATCH_COLUMNS = {
    "product_name": "name_mismatches",
    "protection_eligible": "eligibility_mismatches",
}


def build_id_crosswalk(typed_products: DataFrame, products: DataFrame) -> DataFrame:
    """Map each (id, name) pair in the raw catalog to its product id in the clean catalog."""
    pairs = typed_products.select("product_id", "product_name").dropna().distinct()
    canonical_ids = products.select(
        "product_name", col("product_id").alias("kept_product_id")
    )
    status = (
        when(col("kept_product_id").isNull(), "lost")
        .when(col("kept_product_id") == col("product_id"), "kept")
        .otherwise("merged")
    )
    return join_null_safe(pairs, canonical_ids, ["product_name"], "left").withColumn(
        "status", status
    )


def find_near_duplicate_names(products: DataFrame) -> DataFrame:
    """Return pairs of same-brand products whose names have an edit distance of one or two."""
    products = materialize(products.select("product_id", "product_name", "brand"))
    pairs = find_similar_pairs(products, "product_name", within=["brand"])
    ids = products.select("product_name", "product_id")
    for side in ("a", "b"):
        pairs = pairs.join(
            ids.toDF(f"text_{side}", f"product_id_{side}"), f"text_{side}"
        )
    return pairs.selectExpr(
        "text_a AS name_a",
        "text_b AS name_b",
        "product_id_a",
        "product_id_b",
        "brand",
        "edits",
    )


def find_catalog_mismatches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return sold product ids that are missing from the catalog or have mismatched attributes."""
    variants = lines.groupBy("product_id", *MISMATCH_COLUMNS).agg(
        *totals("line_count", "total_sales")
    )
    for attribute, mismatch_column in MISMATCH_COLUMNS.items():
        catalog_values = products.select(
            "product_id", attribute, lit(0).alias(mismatch_column)
        ).distinct()
        variants = join_null_safe(
            variants, catalog_values, ["product_id", attribute], "left"
        )
    count_columns = MISMATCH_COLUMNS.values()
    product_totals = variants.groupBy("product_id").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("total_sales").cast(AMOUNT_TYPE).alias("total_sales"),
        *(F.sum(coalesce(name, "line_count")).alias(name) for name in count_columns),
    )
    catalog_ids = products.select(
        "product_id", lit(True).alias("in_catalog")
    ).distinct()
    return (
        product_totals.where(greatest(*count_columns) > 0)
        .join(catalog_ids, "product_id", "left")
        .fillna({"in_catalog": False})
        .withColumns(
            {name: when(col("in_catalog"), col(name)) for name in count_columns}
        )
        .select("product_id", "in_catalog", "line_count", "total_sales", *count_columns)
    )


def product_id_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each raw product id to its canonical id, to trace sales recorded under dropped ids."""
    raw_df = RetailData(spark, input_dir).raw(PRODUCTS)
    return build_id_crosswalk(
        PRODUCTS.typed(raw_df), PRODUCTS.clean(raw_df, ["product_id", "product_name"])
    )


def product_name_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report likely duplicate products that deduplication misses because of a typo in the name."""
    return find_near_duplicate_names(RetailData(spark, input_dir).products())


def pos_catalog_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report products whose POS lines have an unknown id or a mismatched name or eligibility."""
    data = RetailData(spark, input_dir)
    lines = data.lines("product_id", "sale_amount", *MISMATCH_COLUMNS)
    return find_catalog_mismatches(lines, data.products())
