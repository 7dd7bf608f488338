"""Reconcile the employee views with the product view, accounting for unknown and shared ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from tillhouse.functions.calendar import MONTH
from tillhouse.functions.kpis import totals
from tillhouse.functions.ratios import amount_or_zero
from tillhouse.operators.joins import union_all
from tillhouse.plans import views
from tillhouse.plans.cleaning import EMPLOYEES
from tillhouse.plans.dataset import RetailData


def _count_rows_per_id(employees: DataFrame) -> DataFrame:
    return employees.groupBy("employee_id").agg(count("*").alias("employee_rows"))


def find_shared_ids(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Return ids shared by multiple employees, with their sales and the overcounted amount."""
    sales = lines.groupBy("employee_id").agg(*totals("line_count", "total_sales"))
    return (
        _count_rows_per_id(employees)
        .where("employee_rows > 1")
        .join(sales, "employee_id", "left")
        .select(
            "employee_id",
            "employee_rows",
            zeroifnull("line_count").alias("line_count"),
            amount_or_zero(col("total_sales")).alias("line_sales"),
            amount_or_zero(expr("total_sales * (employee_rows - 1)")).alias(
                "overcounted_sales"
            ),
        )
    )


def find_unknown_sellers(
    lines: DataFrame, employees: DataFrame, raw_employees: DataFrame
) -> DataFrame:
    """Return sales per unmatched employee id, and whether the id is in the raw employee table."""
    raw_ids = raw_employees.select(
        EMPLOYEES.read("employee_id").alias("employee_id"),
        lit("dropped_in_cleaning").alias("cause"),
    )
    return (
        lines.groupBy("employee_id")
        .agg(
            *totals("line_count", "total_sales"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .join(employees.select("employee_id").distinct(), "employee_id", "left_anti")
        .join(raw_ids.distinct(), "employee_id", "left")
        .fillna({"cause": "never_listed"})
    )


def reconcile_months(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Return monthly sales from three views and the two adjustments that should reconcile them.

    Totals come from the view definitions, while the adjustments are computed directly from the
    lines, so a bug in a view shows up as a month that does not reconcile.
    """
    monthly = views.EMPLOYEE_MONTHLY.over(lines=lines, employees=employees)
    departments = views.DEPARTMENT_SUMMARY.over(monthly=monthly)
    seller_totals = (
        lines.groupBy(*MONTH, "employee_id")
        .agg(*totals("total_sales"))
        .join(_count_rows_per_id(employees), "employee_id", "left")
    )
    measures = {
        "product_total": (views.PRODUCT_PERFORMANCE.over(lines=lines), "total_sales"),
        "department_total": (departments, "department_total_sales"),
        "store_total": (views.STORE_MONTHLY.over(monthly=monthly), "store_total_sales"),
        "unknown_employee_sales": (
            seller_totals,
            "if(employee_rows IS NULL, total_sales, NULL)",
        ),
        "overcounted_sales": (seller_totals, "total_sales * (employee_rows - 1)"),
    }
    stacked_df = union_all(
        df.selectExpr(*MONTH, f"'{name}' AS figure", f"{amount_expr} AS amount")
        for name, (df, amount_expr) in measures.items()
    )
    sums = {
        name: F.sum(when(col("figure") == name, col("amount"))) for name in measures
    }
    return stacked_df.groupBy(*MONTH).agg(
        *(amount_or_zero(sums[name]).alias(name) for name in sums)
    )


def employee_id_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report employee ids shared by multiple people and the sales that the views overcount."""
    data = RetailData(spark, input_dir)
    return find_shared_ids(data.lines("employee_id", "sale_amount"), data.employees())


def unknown_employee_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report sellers missing from the employee, department and store views, with the cause."""
    data = RetailData(spark, input_dir)
    lines = data.lines("employee_id", "sale_date", "sale_amount")
    return find_unknown_sellers(lines, data.employees(), data.raw(EMPLOYEES))


def monthly_sales_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile monthly sales between the product and store views, to the cent."""
    data = RetailData(spark, input_dir)
    return reconcile_months(data.stored_lines(), data.employees())
