"""Change feed definitions: the merge key, validity rule and void rule for each silver table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.dedupe import keep_latest
from tillhouse.operators.filters import filter_without_pushdown
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.cleaning import EMPLOYEES, LINES, PRODUCTS, Entity
from tillhouse.sources.layouts import MESSAGE_ORDER


@dataclass(frozen=True)
class Feed:
    """A change feed in which each message carries a full row.

    The latest valid message replaces all rows with its key, or deletes them if it is a void. `day`
    is an optional date column in the key, used to sort stored rows and partition the voids.
    """

    entity: Entity
    key: tuple[str, ...]
    is_usable: str
    is_void: str | None = None
    day: str | None = None

    def latest(self, messages: DataFrame) -> DataFrame:
        """Clean the messages and return the latest valid one for each key."""
        columns = list(self.entity.table.columns)
        valid_df = filter_without_pushdown(
            self.entity.typed(messages), self.is_usable, columns
        )
        return keep_latest(valid_df, self.key, MESSAGE_ORDER)

    def without_voids(self, messages: DataFrame) -> DataFrame:
        return messages.where(f"NOT ({self.is_void})") if self.is_void else messages

    def untouched(self, df: DataFrame, messages: DataFrame) -> DataFrame:
        """Return the rows whose key matches no message."""
        return join_null_safe(df, messages.select(*self.key), self.key, "left_anti")


EMPLOYEE_FEED = Feed(EMPLOYEES, ("employee_id",), is_usable="employee_id IS NOT NULL")
CATALOG_FEED = Feed(
    PRODUCTS,
    PRODUCTS.key,
    is_usable="product_name IS NOT NULL AND product_id IS NOT NULL",
)
POS_FEED = Feed(
    LINES,
    LINES.key,
    is_usable="employee_id IS NOT NULL AND sale_amount IS NOT NULL",
    is_void="sale_amount = 0",
    day="sale_date",
)
