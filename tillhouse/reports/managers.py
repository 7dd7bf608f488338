"""Manager reports: the reporting hierarchy and team sales rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions import text
from tillhouse.functions.calendar import MONTH
from tillhouse.functions.kpis import rates, totals
from tillhouse.functions.ratios import AMOUNT_TYPE
from tillhouse.operators.hierarchy import sum_over_descendants, trace_to_roots
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.dataset import RetailData


def parse_manager_ids(employees: DataFrame) -> DataFrame:
    """Return each row's employee id and its manager id, parsed from the stored string."""
    manager_id = text.identifier(text.remove_carriage_returns(col("manager_id")))
    return employees.select("employee_id", manager_id.alias("manager_id"))


def build_reporting_links(employees: DataFrame) -> DataFrame:
    """Build one (node, parent) edge per employee id.

    The parent is the smallest of the employee's manager ids that matches an existing employee.
    """
    known_ids = employees.selectExpr(
        "employee_id AS manager_id", "employee_id AS parent"
    ).distinct()
    return (
        join_null_safe(parse_manager_ids(employees), known_ids, ["manager_id"], "left")
        .groupBy(col("employee_id").alias("node"))
        .agg(F.min("parent").alias("parent"))
    )


def resolve_manager_chains(employees: DataFrame) -> DataFrame:
    """Resolve each employee's manager, root manager and depth; flag chains that end in a cycle."""
    return trace_to_roots(build_reporting_links(employees)).selectExpr(
        "node AS employee_id",
        "parent AS manager_id",
        "root AS top_id",
        "int(depth) AS depth",
        "root IS NULL AS endless",
    )


def compute_team_sales(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Sum the monthly sales of each manager's direct and indirect reports, excluding their own."""
    employee_sales = (
        lines.groupBy(col("employee_id").alias("node"), *MONTH)
        .agg(*totals("line_count", "total_sales", "plans_sold", "eligible_lines"))
        .fillna({"plans_sold": 0})
        .withColumn("seller_count", lit(1))
    )
    return sum_over_descendants(
        build_reporting_links(employees), employee_sales, by=MONTH
    ).select(
        col("node").alias("manager_id"),
        *MONTH,
        "seller_count",
        "line_count",
        col("total_sales").cast(AMOUNT_TYPE),
        *rates("protection_attach_rate"),
    )


def manager_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each employee's root manager and hierarchy depth, flagging reporting cycles."""
    return resolve_manager_chains(RetailData(spark, input_dir).employees())


def manager_team_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly sales and protection attach rate for each manager's team, at any depth."""
    data = RetailData(spark, input_dir)
    return compute_team_sales(data.measured_lines(), data.employees())
