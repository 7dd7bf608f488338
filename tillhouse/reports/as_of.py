"""Point-in-time reports using the seller's department and the list price as of the sale date.

A change takes effect at the first UTC midnight at or after its message timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from tillhouse.functions.calendar import MONTH, first_full_day
from tillhouse.functions.kpis import IS_SALE, totals
from tillhouse.functions.ratios import AMOUNT_TYPE, percent
from tillhouse.maintenance.feeds import POS_FEED
from tillhouse.maintenance.history import read_assignment_events
from tillhouse.operators.dedupe import keep_latest
from tillhouse.operators.joins import join_as_of
from tillhouse.plans.cleaning import LINES, PRODUCTS
from tillhouse.plans.dataset import RetailData
from tillhouse.sources.layouts import MESSAGE_ORDER
from tillhouse.storage.scratch import materialize


def compute_department_sales_as_of(
    lines: DataFrame, assignment_events: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by each seller's department as of the sale date."""
    dated_events = assignment_events.withColumn(
        "first_day", first_full_day(col("valid_from"))
    )
    changes = keep_latest(dated_events, ["employee_id", "first_day"], ["valid_from"])
    by_seller_day = lines.groupBy(*MONTH, "employee_id", "sale_date")
    daily_sales = by_seller_day.agg(*totals("line_count", "total_sales"))
    return (
        join_as_of(
            daily_sales, changes, ["employee_id"], day="sale_date", value="department"
        )
        .groupBy(*MONTH, "department")
        .agg(
            count_distinct("employee_id").alias("employee_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_sales").cast(AMOUNT_TYPE).alias("total_sales"),
        )
    )


def build_price_history(products: DataFrame, messages: DataFrame) -> DataFrame:
    """Build each product's price history from the latest update per effective date.

    The initial price is the product's lowest catalog price.
    """
    has_valid_price = "product_id IS NOT NULL AND price > 0"
    initial_prices = (
        products.where(has_valid_price)
        .groupBy("product_id")
        .agg(F.min("price").alias("price"))
    )
    price_updates = PRODUCTS.typed(messages).where(has_valid_price)
    dated_updates = price_updates.withColumn(
        "first_day", first_full_day(col("sent_at"))
    )
    return (
        keep_latest(dated_updates, ["product_id", "first_day"], MESSAGE_ORDER)
        .select("product_id", "price", "first_day")
        .unionByName(initial_prices, allowMissingColumns=True)
    )


def compute_discounts(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each seller's monthly discount against the list prices as of each sale date."""
    sales = lines.where(f"{IS_SALE} AND quantity > 0 AND sale_amount > 0")
    return (
        join_as_of(sales, prices, ["product_id"], day="sale_date", value="price")
        .where("price IS NOT NULL")
        .groupBy(*MONTH, "employee_id")
        .agg(
            *totals("line_count"),
            expr("sum(price * quantity)").cast(AMOUNT_TYPE).alias("list_value"),
            *totals("total_sales"),
        )
        .withColumn("discount_pct", percent("list_value - total_sales", "list_value"))
    )


def _get_merged_lines(data: RetailData, *columns: str) -> DataFrame:
    """Merge the POS feed into the cleaned lines; return key, month, amount and given columns."""
    lines = data.lines(*LINES.key, *MONTH, "sale_amount", *columns)
    latest_changes = materialize(
        POS_FEED.latest(data.feed(LINES)).select(*lines.columns)
    )
    return POS_FEED.untouched(lines, latest_changes).unionByName(
        POS_FEED.without_voids(latest_changes)
    )


def department_sales_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute sales to the seller's department on the sale date, not their current one."""
    data = RetailData(spark, input_dir)
    return compute_department_sales_as_of(
        _get_merged_lines(data), read_assignment_events(data)
    )


def discount_against_list_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each seller's discount against the list price in effect on the sale date."""
    data = RetailData(spark, input_dir)
    prices = build_price_history(
        PRODUCTS.clean(data.raw(PRODUCTS)), data.feed(PRODUCTS)
    )
    return compute_discounts(_get_merged_lines(data, "quantity", "is_return"), prices)
