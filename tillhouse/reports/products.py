"""Product reports: top sellers, returns, margins, ABC classes, dormancy and basket affinity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, isnull, row_number, when

from tillhouse.functions.calendar import (
    IS_VALID_MONTH,
    MONTH,
    month_columns,
    month_index,
)
from tillhouse.functions.kpis import IS_SALE, IS_SALE_OR_RETURN, totals
from tillhouse.functions.ratios import AMOUNT_TYPE, amount_or_zero, percent, ratio
from tillhouse.operators.cooccurrence import compute_basket_sizes, find_frequent_pairs
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordered import ROW_NUMBER, OrderedGroups, RunningTotal
from tillhouse.plans.cleaning import LINES
from tillhouse.plans.dataset import RetailData
from tillhouse.session import small_tasks
from tillhouse.storage.scratch import materialize

TOP_PRODUCTS = 5
RETURN_RANKING_MIN_LINES = 20
DORMANT_AFTER_MONTHS = 3
PAIR_MIN_BASKETS = 3

# Cumulative revenue cutoffs for classes A and B, as percentages of total revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def get_top_products(
    lines: DataFrame, catalog: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the `top_n` catalog products by sales for each category and valid month."""
    sales = (
        lines.where(IS_VALID_MONTH)
        .groupBy(*MONTH, "product_id")
        .agg(*totals("total_sales", "total_quantity"))
    )
    rank_window = Window.partitionBy(*MONTH, "category").orderBy(
        desc("total_sales"), "product_id"
    )
    return (
        sales.join(catalog, "product_id")
        .select(
            *MONTH,
            "category",
            "product_id",
            "product_name",
            "total_sales",
            "total_quantity",
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
    )


def rank_by_return_rate(
    lines: DataFrame, catalog: DataFrame, min_lines: int = RETURN_RANKING_MIN_LINES
) -> DataFrame:
    """Rank products by return rate within each category and add the category's overall rate.

    The ranking window runs over distinct percentages (at most 10,001) rather than over products.
    """
    products = materialize(
        lines.where(IS_SALE_OR_RETURN)
        .groupBy("product_id")
        .agg(*totals("line_count", "return_count"))
        .join(catalog, "product_id")
        .select("product_id", "category", "line_count", "return_count")
        .withColumn("return_pct", percent("return_count", "line_count"))
    )
    has_min_lines = col("line_count") >= min_lines
    category_window = Window.partitionBy("category")
    cumulative_count = F.sum("ranked").over(category_window.orderBy(desc("return_pct")))
    rate_ranks = (
        products.groupBy("category", "return_pct")
        .agg(
            count_if(has_min_lines).alias("ranked"),
            F.sum("line_count").alias("lines"),
            F.sum("return_count").alias("returns"),
        )
        .withColumns(
            {name: F.sum(name).over(category_window) for name in ("lines", "returns")}
        )
        .withColumn("category_return_pct", percent("returns", "lines"))
        .withColumn("place", (cumulative_count - col("ranked") + 1).cast("int"))
        .drop("ranked", "lines", "returns")
    )
    return join_null_safe(
        products.where(has_min_lines), rate_ranks, ["category", "return_pct"]
    )


def compute_margins(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute sales and gross margin by month, category and brand, rounding the margin only once."""
    sales = lines.groupBy(*MONTH, "product_id").agg(
        *totals("line_count", "total_sales")
    )
    sales_without_margin = F.sum(when(isnull("margin_pct"), col("total_sales")))
    return (
        sales.join(catalog, "product_id", "left")
        .groupBy(*MONTH, "category", "brand")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_sales").cast(AMOUNT_TYPE).alias("total_sales"),
            ratio("sum(total_sales * margin_pct)", "100").alias("gross_margin"),
            amount_or_zero(sales_without_margin).alias("sales_without_margin"),
        )
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive sales and classify each by the revenue share ranked above it."""
    sales = (
        lines.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*totals("total_sales"))
        .where("total_sales > 0")
    )
    ordered_sales = OrderedGroups.of(
        sales, group=[], order=[desc("total_sales"), "product_id"]
    )
    ranked = ordered_sales.with_columns(
        place=ROW_NUMBER, cumulative_sales=RunningTotal("total_sales")
    )
    grand_total = ordered_sales.rows.select(F.sum("total_sales")).scalar()
    preceding_sales = expr("cumulative_sales - total_sales")
    abc_class = (
        when(preceding_sales * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_sales * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        "total_sales",
        "place",
        col("cumulative_sales").cast(AMOUNT_TYPE),
        abc_class.alias("abc_class"),
    )


def find_idle_products(
    lines: DataFrame, products: DataFrame, min_months_idle: int = DORMANT_AFTER_MONTHS
) -> DataFrame:
    """Return products that never sold or have not sold for at least `min_months_idle` months.

    Idle time is measured relative to the latest month in which any product sold.
    """
    last_sales = materialize(
        lines.where(f"{IS_SALE} AND {IS_VALID_MONTH}")
        .groupBy("product_id")
        .agg(F.max(month_index()).alias("last_month"))
    )
    last_month = col("last_month")
    months_idle = last_sales.select(F.max(last_month)).scalar() - last_month
    return (
        products.join(last_sales, "product_id", "left")
        .where(last_month.isNull() | (months_idle >= min_months_idle))
        .select(
            "product_name",
            "product_id",
            "category",
            "price",
            *month_columns(last_month, prefix="last_"),
            months_idle.try_cast("int").alias("months_idle"),
        )
    )


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return a (basket, item) row for each product sold on a receipt.

    Together, the two columns form the unique key of a cleaned line.
    """
    return (
        lines.where(IS_SALE)
        .dropna(subset=LINES.key)
        .selectExpr(
            "struct(record_id, employee_id, sale_date) AS basket", "product_id AS item"
        )
    )


def compute_pair_affinities(
    lines: DataFrame, min_baskets: int = PAIR_MIN_BASKETS
) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least `min_baskets` baskets."""
    with small_tasks(lines):
        basket_items = materialize(get_basket_items(lines))
        basket_sizes = compute_basket_sizes(basket_items)
        total_baskets = basket_sizes.select(F.sum("count")).scalar()
        baskets_per_item = basket_items.groupBy("item").count()
        pairs = find_frequent_pairs(basket_items, min_baskets, sizes=basket_sizes)
        for side in ("a", "b"):
            counts = baskets_per_item.toDF(f"item_{side}", f"baskets_{side}")
            pairs = join_null_safe(pairs, counts, [f"item_{side}"])
        affinities = pairs.withColumn("all_baskets", total_baskets).selectExpr(
            "item_a AS product_id_a",
            "item_b AS product_id_b",
            "baskets AS pair_baskets",
            "baskets_a",
            "baskets_b",
            "double(baskets) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
        )
        return materialize(affinities)


def top_products_per_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the five best-selling products for each category and month."""
    data = RetailData(spark, input_dir)
    return get_top_products(
        data.lines(*MONTH, "product_id", "sale_amount", "quantity"), data.catalog()
    )


def product_return_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each product's all-time return rate alongside its category's rate."""
    data = RetailData(spark, input_dir)
    return rank_by_return_rate(data.lines("product_id", "is_return"), data.catalog())


def category_brand_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly sales and gross margin by category and brand."""
    data = RetailData(spark, input_dir)
    return compute_margins(
        data.lines(*MONTH, "product_id", "sale_amount"), data.catalog()
    )


def product_abc_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each product's ABC class: A (top 80% of revenue), B (next 15%) or C (the rest)."""
    return assign_abc_classes(
        RetailData(spark, input_dir).lines("product_id", "sale_amount")
    )


def dormant_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report catalog products that never sold or have not sold in the last three months."""
    data = RetailData(spark, input_dir)
    return find_idle_products(
        data.lines(*MONTH, "product_id", "is_return"), data.products()
    )


def product_pair_affinity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report products frequently bought together to identify cross-sell opportunities."""
    return compute_pair_affinities(
        RetailData(spark, input_dir).lines(*LINES.key, "is_return")
    )
