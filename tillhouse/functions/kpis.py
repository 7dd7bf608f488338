"""Sales KPI definitions shared by the published views and the reports.

Rates are always derived from totals, so line items can be pre-aggregated before a join or shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions.ratios import percent_sql

# Line item columns used to compute the totals.
MEASURE_COLUMNS = (
    "hours_worked",
    "sale_amount",
    "quantity",
    "protection_eligible",
    "protection_plan_sold",
    "membership_sold",
    "service_sold",
    "is_return",
)

# Aggregates over cleaned line items. hours_worked is a monthly value repeated on every line.
TOTALS = {
    "line_count": "count(*)",
    "hours_worked": "max(hours_worked)",
    "total_sales": "sum(sale_amount)",
    "sales_before_returns": "coalesce(sum(if(is_return = 0, sale_amount, NULL)), 0)",
    "total_quantity": "sum(quantity)",
    "lines_with_quantity": "count(quantity)",
    "eligible_lines": "count_if(protection_eligible = 'YES')",
    "plans_sold": "sum(protection_plan_sold)",
    "memberships_sold": "sum(membership_sold)",
    "services_sold": "sum(service_sold)",
    "return_count": "sum(is_return)",
}

# Percentages derived from the totals.
RATES = {
    "protection_attach_rate": f"coalesce({percent_sql('plans_sold', 'eligible_lines')}, 0)",
    "membership_attach": percent_sql("memberships_sold", "lines_with_quantity"),
    "service_attach_rate": percent_sql("services_sold", "lines_with_quantity"),
    "returns_rate": percent_sql("return_count", "lines_with_quantity"),
}

# Line type predicates. Flag values other than 0 and 1 are data entry errors, treated as unknown.
IS_SALE = "is_return = 0"
IS_SALE_OR_RETURN = "is_return IN (0, 1)"
IS_PLAN_ELIGIBLE_SALE = (
    f"protection_eligible = 'YES' AND {IS_SALE} AND protection_plan_sold IN (0, 1)"
)


def totals(*names: str) -> list[Column]:
    """Return the named aggregate columns (all by default). Spark prunes any that are unused."""
    return [expr(f"{TOTALS[name]} AS {name}") for name in names or TOTALS]


def rates(*names: str) -> list[Column]:
    """Return the named rate columns (all by default). The input must contain the totals."""
    return [expr(f"{RATES[name]} AS {name}") for name in names or RATES]
