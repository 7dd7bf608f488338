"""Running totals and lag/lead values over groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillhouse.operators.joins import join_null_safe
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of a non-null SQL expression, including the current row."""

    amount: str


@dataclass(frozen=True)
class AdjacentValue:
    """The lag of a SQL expression, or its lead if `after`. Requires ordering by column names."""

    value: str
    after: bool = False


ROW_NUMBER = RunningTotal("1")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by `group` and `order` into partitions (slices) of similar size.

    Window functions run within a partition. When a group spans several partitions, one summary row
    per partition carries state over to the others. The ordering must have no ties within a group.
    Without group columns, Spark warns about an unpartitioned window; it holds only the summary rows.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition `df` and materialize it, since the boundaries depend on sampling."""
        partitioned = df.repartitionByRange(*group, *order)
        return cls(
            materialize(partitioned.withColumn("_slice", spark_partition_id())),
            group,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **specs: RunningTotal | AdjacentValue) -> "OrderedGroups":
        """Add one window column per keyword argument."""
        carry_cols, new_cols = [], {}
        for name, spec in specs.items():
            carry, new_cols[name] = self._split(spec, col(f"_carried.{name}"))
            carry_cols.append(carry.alias(name))
        key_cols = [*self.group, "_slice"]
        partition_count = count("*").over(Window.partitionBy(*self.group))
        # Only one group can span each boundary, so this has at most two rows per partition.
        summaries = (
            self.sliced.groupBy(*key_cols)
            .agg(
                struct(*carry_cols).alias("_carried"), partition_count.alias("_slices")
            )
            .where("_slices > 1")
            .drop("_slices")
        )
        joined = join_null_safe(self.sliced, broadcast(summaries), key_cols, "left")
        return replace(self, sliced=joined.withColumns(new_cols).drop("_carried"))

    def _split(
        self, spec: RunningTotal | AdjacentValue, carry: Column
    ) -> tuple[Column, Column]:
        """Return expressions for a partition's carry-over and for each row's result given `carry`."""
        row_window = Window.partitionBy(*self.group, "_slice").orderBy(*self.order)
        summary_window = Window.partitionBy(*self.group).orderBy("_slice")
        if isinstance(spec, RunningTotal):
            total = F.sum(expr(spec.amount))
            start = Window.unboundedPreceding
            running_total = total.over(row_window.rowsBetween(start, 0)) + zeroifnull(
                carry
            )
            return (
                F.sum(total).over(summary_window.rowsBetween(start, -1)),
                running_total,
            )
        keyed_value = struct(*self.order, expr(spec.value).alias("_value"))
        offset_fn, boundary_agg = (lead, F.min) if spec.after else (lag, F.max)
        adjacent = coalesce(offset_fn(keyed_value).over(row_window), carry)
        return (
            offset_fn(boundary_agg(keyed_value)).over(summary_window),
            adjacent["_value"],
        )
