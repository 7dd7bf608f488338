"""Explicit layouts for the three record types. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

CSV_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line": "string"}
MESSAGE_COLUMNS = {"message_id": "bigint", "sent_at": "timestamp"}

# When messages share a key, the latest by this ordering takes precedence.
MESSAGE_ORDER = ("sent_at", "message_id")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Layout:
    """The source names, fields and maximum field lengths of a record type."""

    raw_name: str
    csv_name: str
    feed_name: str
    widths: Mapping[str, int]

    @property
    def columns(self) -> dict[str, str]:
        """The raw table schema, in which every column is a string."""
        return dict.fromkeys(self.widths, "string")

    @property
    def feed_columns(self) -> dict[str, str]:
        """The feed message schema: envelope columns followed by all raw columns."""
        return MESSAGE_COLUMNS | self.columns


# Fields are listed in file order, with the maximum character length the raw table accepts.
EMPLOYEES = Layout(
    raw_name="raw_employees",
    csv_name="employees_csv",
    feed_name="employee_feed",
    widths={
        "employee_id": 50,
        "first_name": 255,
        "last_name": 255,
        "position": 255,
        "department": 255,
        "store": 255,
        "hire_date": 50,
        "hourly_rate": 50,
        "employment_type": 50,
        "manager_id": 50,
    },
)
PRODUCTS = Layout(
    raw_name="raw_products",
    csv_name="products_csv",
    feed_name="product_feed",
    widths={
        "product_id": 50,
        "product_name": 500,
        "category": 255,
        "brand": 255,
        "price": 50,
        "protection_eligible": 50,
        "margin_pct": 50,
    },
)
TILL_LINES = Layout(
    raw_name="raw_pos_transactions",
    csv_name="pos_csv",
    feed_name="pos_feed",
    widths={
        "record_id": 50,
        "employee_id": 50,
        "year": 10,
        "month_num": 10,
        "month_name": 50,
        "sale_date": 50,
        "hours_worked": 50,
        "product_id": 50,
        "product_name": 500,
        "sale_amount": 50,
        "quantity": 50,
        "protection_eligible": 50,
        "protection_plan_sold": 50,
        "membership_sold": 50,
        "service_sold": 50,
        "is_return": 50,
        "store": 255,
    },
)
ALL_LAYOUTS = (EMPLOYEES, PRODUCTS, TILL_LINES)

# An incremental export of till lines that extends the raw table.
NEXT_QUARTER = replace(TILL_LINES, raw_name="raw_pos_next_quarter")
