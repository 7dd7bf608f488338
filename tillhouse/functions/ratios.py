"""Exact two-decimal arithmetic for amounts, rates and means.

Operands are column names or SQL expressions. Catalog views can only be stored as SQL, so each
formula is defined once as a SQL string (`*_sql`) and wrapped in a Column for the DataFrame jobs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

# Data type of all reported metrics. Casting to it rounds half away from zero.
AMOUNT_TYPE = "decimal(20,2)"


def ratio_sql(numerator: str, denominator: str, factor: int = 1) -> str:
    """Build SQL for factor * numerator / denominator, rounded to two decimals.

    The result is null for a null operand or zero divisor.

    Decimal division followed by a cast would round twice. Truncating at the third decimal
    preserves the digit that determines the rounding, so the result is exact.
    """
    thousandths = f"({numerator}) * {1000 * factor}L div nullif({denominator}, 0)"
    return f"cast(({thousandths}) * 0.001 AS {AMOUNT_TYPE})"


def percent_sql(part: str, total: str) -> str:
    """Build SQL for 100 * part / total to two decimals; null for a null operand or zero divisor."""
    return ratio_sql(part, total, factor=100)


def mean_sql(value: str) -> str:
    """Build a SQL aggregate for the unweighted mean of non-null values, to two decimals."""
    return ratio_sql(f"sum({value})", f"count({value})")


def ratio(numerator: str, denominator: str) -> Column:
    """Return `ratio_sql` as a Column."""
    return expr(ratio_sql(numerator, denominator))


def percent(part: str, total: str) -> Column:
    """Return `percent_sql` as a Column."""
    return expr(percent_sql(part, total))


def percent_of_positive(part: str, total: str) -> Column:
    """Like `percent`, but return null unless `total` is positive."""
    return percent(part, f"greatest({total}, 0)")


def mean(value: str) -> Column:
    """Return `mean_sql` as a Column."""
    return expr(mean_sql(value))


def amount_or_zero(value: Column) -> Column:
    """Cast the value to AMOUNT_TYPE, replacing null with 0."""
    return coalesce(value, lit(0)).cast(AMOUNT_TYPE)
