"""Hierarchy traversal by pointer jumping, in O(log depth) iterations.

`edges` has one (node, parent) row per node. The parent is null or itself a node, and edges may form
cycles. Each iteration joins every node's jump with its target's jump, doubling the distance. The
transitive closure is never built, so a deep chain needs no more rows than a flat hierarchy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit

from tillhouse.operators.joins import join_null_safe, join_salted
from tillhouse.storage.scratch import (
    IterativeMaterializer,
    materialize,
    temporary_tables,
)


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Add each node's root and depth. Both are null if its path leads into a cycle."""
    checkpoint = IterativeMaterializer()
    paths = checkpoint(
        edges.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS reached",
            "if(parent IS NULL, 0L, 1L) AS steps",
            "parent IS NULL AS ended",
        )
    )
    # Depths are contiguous, so if an iteration resolves no path, all the rest lead into cycles.
    prev_unresolved = None
    unresolved = paths.where("NOT ended").count()
    while unresolved not in (0, prev_unresolved):
        next_jumps = paths.selectExpr(
            "node AS reached", "struct(reached, steps, ended) AS next"
        )
        extended = join_salted(
            paths.where("NOT ended"), next_jumps, ["reached"], "node"
        )
        extended = extended.selectExpr(
            "node",
            "parent",
            "next.reached",
            "steps + next.steps AS steps",
            "next.ended",
        )
        paths = checkpoint(paths.where("ended").unionByName(extended))
        prev_unresolved = unresolved
        unresolved = paths.where("NOT ended").count()
    return paths.selectExpr(
        "node",
        "parent",
        "if(ended, reached, NULL) AS root",
        "if(ended, steps, NULL) AS depth",
    )


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return (node, loop) for each node on a cycle, where `loop` is the cycle's smallest node.

    Each iteration prunes nodes that lack an incoming or a next jump. Once none is pruned, the jumps
    are a permutation of the remaining nodes, so all of them are on cycles.
    """
    jumps = edges.where("parent IS NOT NULL").selectExpr(
        "node", "parent AS target", "node AS loop"
    )
    prev_node_count = None
    checkpoint = IterativeMaterializer()
    while True:
        next_jumps = jumps.selectExpr("node AS target", "struct(target, loop) AS next")
        jumps = checkpoint(
            jumps.join(jumps.selectExpr("target AS node").distinct(), "node")
            .join(next_jumps, "target")
            .withColumn("renamed", expr("next.loop < loop"))
            .selectExpr(
                "node", "next.target", "least(loop, next.loop) AS loop", "renamed"
            )
        )
        node_count, relabeled_count = jumps.selectExpr(
            "count(*)", "count_if(renamed)"
        ).first()
        if node_count in (0, prev_node_count) and not relabeled_count:
            return jumps.select("node", "loop")
        prev_node_count = node_count


def sum_over_descendants(
    edges: DataFrame, values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum the values of each node's descendants, excluding the node itself, grouped by `by`.

    `values` holds `node`, the `by` columns and otherwise only non-null numeric columns. Cycles are
    first split into separate trees; a node on a cycle then gets the total of all of that cycle's
    trees, minus its own values.
    """
    measures = [name for name in values.columns if name not in ("node", *by)]
    sum_cols = [*measures, "_sources"]

    def sum_by(df: DataFrame, key_col: str) -> DataFrame:
        return df.groupBy(key_col, *by).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )

    edges = materialize(edges)
    values = materialize(values).withColumn("_sources", lit(1))
    cycles = find_cycle_members(edges)
    jumps = (
        edges.dropna()
        .join(cycles, "node", "left_anti")
        .selectExpr("node", "parent AS target")
    )

    subtotals = sum_by(values.join(jumps, "node"), "target").withColumnRenamed(
        "target", "node"
    )
    # The depth covered by `subtotals` equals the jump length, and each iteration doubles both.
    with temporary_tables(edges.sparkSession) as checkpoint:
        while not jumps.isEmpty():
            receivers = explode(array_compact(array("node", "target")))
            propagated = join_null_safe(subtotals, jumps, ["node"], "left").withColumn(
                "node", receivers
            )
            subtotals, jumps = sum_by(propagated, "node"), checkpoint(
                _double_jumps(jumps)
            )
        subtotals = materialize(subtotals)

    cycle_totals = sum_by(subtotals.unionByName(values).join(cycles, "node"), "loop")
    member_totals = join_null_safe(cycles, cycle_totals, ["loop"]).drop("loop")
    negated_cols = {name: -col(name) for name in sum_cols}
    negated_values = values.join(cycles, "node", "left_semi").withColumns(negated_cols)
    acyclic_sums = subtotals.join(cycles, "node", "left_anti")
    cyclic_sums = sum_by(member_totals.unionByName(negated_values), "node").where(
        "_sources > 0"
    )
    return acyclic_sums.unionByName(cyclic_sums).drop("_sources")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    next_jumps = jumps.selectExpr("node AS target", "target AS next_target")
    joined = join_salted(jumps, next_jumps, ["target"], "node")
    return joined.selectExpr("node", "next_target AS target")
