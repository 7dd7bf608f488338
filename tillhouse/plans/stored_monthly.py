"""Materialize the monthly employee view so that reports avoid a full scan of the POS lines."""

from tillhouse.functions.ratios import AMOUNT_TYPE
from tillhouse.plans.cleaning import EMPLOYEES, LINES
from tillhouse.plans.views import EMPLOYEE_MONTHLY, METRICS, PROFILE_COLUMNS
from tillhouse.storage.derived import DerivedTable
from tillhouse.storage.tables import BY_BOOKED_MONTH, Table

MONTHLY_COLUMNS = {
    "month_num": "int",
    "year": "int",
    "employee_id": "bigint",
    **dict.fromkeys(PROFILE_COLUMNS, "string"),
    "hours_worked": "int",
    **dict.fromkeys(METRICS, AMOUNT_TYPE),
}


def define_monthly_table(name: str, source: Table) -> DerivedTable:
    """Define the monthly employee table over POS lines partitioned by booked month or day."""
    return DerivedTable(
        Table("gold", name, MONTHLY_COLUMNS, BY_BOOKED_MONTH),
        lambda lines, employees: EMPLOYEE_MONTHLY.over(
            lines=lines, employees=employees
        ),
        source,
        lookups=(EMPLOYEES.table,),
    )


STORED_MONTHLY = define_monthly_table("employee_monthly", LINES.table)
