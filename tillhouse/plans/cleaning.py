"""Cleaning rules for each raw table: column parsers, a validity filter and a deduplication key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, pmod

from tillhouse.functions import text
from tillhouse.functions.calendar import date_to_period
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.filters import filter_without_pushdown
from tillhouse.operators.placement import (
    TASK_COLUMN,
    repartition_in_order,
    has_skewed_key,
    overfills_task,
)
from tillhouse.sources import layouts
from tillhouse.sources.layouts import MESSAGE_COLUMNS, Layout
from tillhouse.storage.tables import BY_BOOKED_MONTH, BY_SALE_DAY, Partitioning, Table


@dataclass(frozen=True)
class ColumnParser:
    """The data type of a clean column and the rule that parses it from a raw string."""

    data_type: str
    rule: Callable[[Column], Column]


AS_IS = ColumnParser("string", lambda raw: raw)
STANDARD = ColumnParser("string", text.standard)
OR_NOT_AVAILABLE = ColumnParser("string", text.or_not_available)
DEPARTMENT = ColumnParser("string", text.department)
YES_OR_NO = ColumnParser("string", text.yes_or_no)
IDENTIFIER = ColumnParser("bigint", text.identifier)
WHOLE_NUMBER = ColumnParser("int", text.whole_number)
SMALL_COUNT = ColumnParser("int", text.small_count)
MONEY = ColumnParser("decimal(10,2)", text.decimal)
MARGIN = ColumnParser(
    "decimal(5,2)", lambda raw: text.decimal(text.remove_carriage_returns(raw), 5)
)
DASHED_DATE = ColumnParser("date", lambda raw: text.date(raw, "-"))
SLASHED_DATE = ColumnParser("date", lambda raw: text.date(raw, "/"))

# Co-locate each seller's lines for a month so that scans can pre-aggregate them before the
# shuffle. The group count is bounded by the number of months times this value.
SELLER_GROUPS = 128
BY_SELLERS_MONTH = Partitioning(
    "sellers_month",
    ("sale_date", "employee_id"),
    lambda sale_date, employee_id: date_to_period(sale_date) * SELLER_GROUPS
    + pmod(F.hash(employee_id), SELLER_GROUPS),
)


@dataclass(frozen=True)
class Entity:
    """The schema and cleaning rules of one silver table.

    Rows that fail `is_valid` are dropped first. The rest are deduplicated on `key`, keeping the row
    that sorts first by the other columns. Rows with a null `required_id` are dropped last: since
    nulls sort first, one unparseable id removes all rows with its key, which the audits report.
    """

    name: str
    layout: Layout
    readings: Mapping[str, ColumnParser]
    key: tuple[str, ...]
    is_valid: str = "true"
    required_id: str | None = None
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()
    placement: Partitioning | None = None

    @property
    def columns(self) -> dict[str, str]:
        return {name: parser.data_type for name, parser in self.readings.items()}

    @property
    def table(self) -> Table:
        """The silver table. Rows that came from a feed also record their source message."""
        columns = self.columns | MESSAGE_COLUMNS
        return Table("silver", self.name, columns, self.partitioning, self.sorted_by)

    @property
    def voids(self) -> Table:
        """Tombstones since the last full load, so late messages cannot restore a voided line."""
        columns = self._key_columns | MESSAGE_COLUMNS
        return Table("silver", f"{self.name}_voids", columns, BY_SALE_DAY)

    @property
    def recovered(self) -> Table:
        """The keys of rows recovered from quarantine since the last full load."""
        return Table("silver", f"{self.name}_recovered", self._key_columns)

    @property
    def _key_columns(self) -> dict[str, str]:
        return {name: self.columns[name] for name in self.key}

    def read(self, column: str) -> Column:
        """Return the expression that parses a raw column."""
        return self.readings[column].rule(col(column))

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the entity's columns without dropping rows. Other columns pass through."""
        return raw_df.withColumns({name: self.read(name) for name in self.readings})

    def valid(self, raw_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return the valid parsed rows, duplicates included, optionally selecting `columns`."""
        return filter_without_pushdown(
            self.typed(raw_df), self.is_valid, columns or raw_df.columns
        )

    def winners(self, raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate the valid rows by key, returning at least the given columns.

        Columns after the last requested one could only break ties between rows that match on
        every requested column, so they are pruned from the scan and the shuffle.
        """
        sort_columns = [name for name in self.readings if name not in self.key]
        while sort_columns and sort_columns[-1] not in (*columns, self.required_id):
            sort_columns.pop()
        return keep_first(self.valid(raw_df, [*self.key, *sort_columns]), self.key)

    def clean(self, raw_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return the clean table, optionally selecting `columns`."""
        columns = columns or list(self.readings)
        return self._identified(self.winners(raw_df, columns)).select(*columns)

    def clean_for_storing(self, raw_df: DataFrame) -> DataFrame:
        """Return the clean table, partitioned so it can be written without another shuffle.

        `placement` is derived from the key and mostly aligns with the table's partitions, so one
        shuffle co-locates both a key's duplicates and an output file's rows. A separate
        deduplication shuffle runs first only if a skewed key would overload a task.
        """
        if not self.placement:
            return self.clean(raw_df)
        group_key = self.placement.rule(*map(self.read, self.placement.source))
        group_sizes = dict(raw_df.groupBy(group_key).count().collect())
        valid_df = self.valid(raw_df, list(self.readings))
        has_oversized_group = any(map(overfills_task, group_sizes.values()))
        if has_oversized_group and has_skewed_key(
            raw_df, self.key, sum(group_sizes.values())
        ):
            valid_df = keep_first(valid_df, self.key)
        partitioned_df = repartition_in_order(
            valid_df, self.key, self.placement.value(), group_sizes
        )
        return self._identified(
            keep_first(partitioned_df, [*self.key, TASK_COLUMN])
        ).drop(TASK_COLUMN)

    def _identified(self, deduped_df: DataFrame) -> DataFrame:
        return (
            deduped_df.where(isnotnull(self.required_id))
            if self.required_id
            else deduped_df
        )


EMPLOYEES = Entity(
    name="employees",
    layout=layouts.EMPLOYEES,
    readings={
        "employee_id": IDENTIFIER,
        "first_name": STANDARD,
        "last_name": STANDARD,
        "position": OR_NOT_AVAILABLE,
        "department": DEPARTMENT,
        "store": AS_IS,
        "hire_date": DASHED_DATE,
        "hourly_rate": OR_NOT_AVAILABLE,
        "employment_type": AS_IS,
        "manager_id": AS_IS,
    },
    key=("first_name", "last_name", "hire_date"),
    required_id="employee_id",
)
PRODUCTS = Entity(
    name="products",
    layout=layouts.PRODUCTS,
    readings={
        "product_id": IDENTIFIER,
        "product_name": STANDARD,
        "category": STANDARD,
        "brand": STANDARD,
        "price": MONEY,
        "protection_eligible": YES_OR_NO,
        "margin_pct": MARGIN,
    },
    key=("product_name",),
    is_valid="product_name IS NOT NULL",
    required_id="product_id",
)
LINES = Entity(
    name="pos_transactions",
    layout=layouts.TILL_LINES,
    readings={
        "record_id": IDENTIFIER,
        "employee_id": IDENTIFIER,
        "year": WHOLE_NUMBER,
        "month_num": WHOLE_NUMBER,
        "month_name": STANDARD,
        "sale_date": SLASHED_DATE,
        "hours_worked": WHOLE_NUMBER,
        "product_id": IDENTIFIER,
        "product_name": STANDARD,
        "sale_amount": MONEY,
        "quantity": SMALL_COUNT,
        "protection_eligible": YES_OR_NO,
        "protection_plan_sold": SMALL_COUNT,
        "membership_sold": SMALL_COUNT,
        "service_sold": SMALL_COUNT,
        "is_return": SMALL_COUNT,
        "store": AS_IS,
    },
    key=("record_id", "employee_id", "sale_date", "product_id"),
    is_valid="employee_id IS NOT NULL AND sale_amount <> 0",
    partitioning=BY_BOOKED_MONTH,
    sorted_by=("sale_date",),
    placement=BY_SELLERS_MONTH,
)
ENTITIES = (EMPLOYEES, PRODUCTS, LINES)
