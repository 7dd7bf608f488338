"""Table definitions and partitioning schemes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.calendar import (
    MONTH,
    day_number,
    period,
    date_to_period,
    utc_day,
)


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the rule that derives it from the `source` columns."""

    column: str
    source: tuple[str, ...]
    rule: Callable[..., Column]

    def value(self) -> Column:
        return self.rule(*map(col, self.source))

    def values_in(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values. They are date-based, so the list stays small."""
        return sorted(
            value for (value,) in df.select(self.value()).distinct().collect()
        )


BY_BOOKED_MONTH = Partitioning("period", MONTH, period)
BY_SALE_DAY = Partitioning(
    "day", ("sale_date",), lambda date: day_number(date_to_period(date), date)
)

# Partition by booked month, subdivided by the sale date's day of month.
BY_BOOKED_DAY = Partitioning(
    "day",
    (*MONTH, "sale_date"),
    lambda year, month, date: day_number(period(year, month), date),
)


def by_utc_month(column: str) -> Partitioning:
    """Return a partitioning by the UTC month of a timestamp column."""
    return Partitioning(
        "period", (column,), lambda timestamp: date_to_period(utc_day(timestamp))
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table. `sorted_by` orders the rows in each partition, so scans can skip pages."""

    layer: str
    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns and the partition column."""
        return {**self.columns, **dict.fromkeys(self.partition_columns, "int")}

    def partition_folder(self, root: str, partition: int) -> str:
        return f"{root}/{self.partitioning.column}={partition}"

    def arrange(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Cast `df` to the table schema and, if partitioned, add the partition column and sort.

        `gather` rebalances the rows with a shuffle to produce well-sized files. Without it, every
        task writes one file for each partition present in its input.
        """
        cast_columns = [
            expr(f"cast({name} AS {data_type}) AS {name}")
            for name, data_type in self.columns.items()
        ]
        if not self.partitioning:
            return df.select(*cast_columns)
        partition_column = self.partitioning.column
        df = df.select(*cast_columns, self.partitioning.value().alias(partition_column))
        if gather:
            df = df.hint("rebalance", partition_column)
        return df.sortWithinPartitions(partition_column, *self.sorted_by)
