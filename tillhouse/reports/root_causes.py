"""Root cause analysis of month-over-month drops in the chain-wide protection attach rate.

Terminology:

- Cell: a month's counts at the finest grain, grouped by all dimensions.
- Mix: a month's cells rolled up by department, category and brand.
- Slice: one group in any grouping set of the dimensions. `slicing` holds the grouping set ID.
- Owner: the seller or store that a slice is restricted to, if any.

A slice's contribution in a month is its plans sold minus those expected at the prior month's chain
rate, divided by the month's total eligible lines. Changes in contribution across disjoint slices
covering the chain sum exactly to the change in its rate, capturing both rate effects (a slice sold
fewer plans) and volume shifts (a low-rate slice grew).

A slice is a candidate if it dropped significantly more than the remaining lines, after correcting
for multiple comparisons. It becomes a cause unless it overlaps a more significant candidate, which
favors neither coarse nor fine slices. The causes' lines are removed and the search repeats until no
candidates remain, so causes never overlap. The unexplained drop is reported as the month's residual.

Larger inputs reveal more causes and need more iterations, so an iteration avoids shuffling or
rewriting the cells. It updates only the mix totals and the list of cells already explained by
store-level or seller-level causes.
"""

from collections.abc import Sequence
from itertools import combinations
from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions import text
from tillhouse.functions.calendar import IS_VALID_MONTH, month_columns, month_index
from tillhouse.functions.kpis import IS_PLAN_ELIGIBLE_SALE
from tillhouse.functions.ratios import percent
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import join_null_safe, union_all
from tillhouse.operators.subtotals import GroupingSpec, Subtotals
from tillhouse.plans.cleaning import EMPLOYEES, LINES
from tillhouse.plans.dataset import RetailData
from tillhouse.session import small_splits
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.layouts import NEXT_QUARTER
from tillhouse.storage.scratch import IterativeMaterializer, materialize

# Accepted probability of reporting a cause for a month whose drop is only random variation.
FALSE_POSITIVE_RATE = 0.01

# Placeholder for missing dimension values, since null in a slice key means "any value".
UNKNOWN = "(unknown)"

_DIMENSION_COLUMNS = ("store", "department", "category", "brand")
DIMENSIONS = (*_DIMENSION_COLUMNS, "employee_id")
GROUPING_SETS = [
    columns
    for size in range(len(DIMENSIONS))
    for columns in combinations(DIMENSIONS, size + 1)
]

# Materialized cells take only a few bytes each, so limit the input size of each aggregation task.
CELL_BYTES_PER_TASK = 4 * 1024**2

# Row limits for broadcasting slices and mixes. Larger inputs are joined to the cells with a shuffle.
MAX_BROADCAST_SLICES = 100_000
MAX_BROADCAST_MIXES = 500_000

# Each seller has one department, so grouping by both only duplicates the seller's slice,
# which would win the tie-break anyway.
_DISTINCT_GROUPING_SET_IDS = [
    set_id
    for set_id, columns in enumerate(GROUPING_SETS)
    if not {"department", "employee_id"} <= {*columns}
]
_SELLER_GROUPING_SET_IDS = [
    set_id
    for set_id in _DISTINCT_GROUPING_SET_IDS
    if "employee_id" in GROUPING_SETS[set_id]
]
_LABEL_GROUPING_SET_IDS = [
    set_id
    for set_id in _DISTINCT_GROUPING_SET_IDS
    if set_id not in _SELLER_GROUPING_SET_IDS
]
_STORE_GROUPING_SET_IDS = [
    set_id for set_id in _LABEL_GROUPING_SET_IDS if "store" in GROUPING_SETS[set_id]
]
_CHAIN_GROUPING_SET_IDS = [
    set_id
    for set_id in _LABEL_GROUPING_SET_IDS
    if set_id not in _STORE_GROUPING_SET_IDS
]
_GROUPING_SET_IDS_BY_OWNER = {
    "employee_id": _SELLER_GROUPING_SET_IDS,
    "store": _STORE_GROUPING_SET_IDS,
}

_COUNT_COLUMNS = ("lines", "plans", "lines_before", "plans_before")
_CHAIN_METRIC_COLUMNS = ("all_lines", "all_before", "rate", "norm")
_SLICE_KEY = ("month", "slicing", *DIMENSIONS)
_MIX_KEY = ("month", "department", "category", "brand")
_CELL_KEY = ("mix", *_GROUPING_SET_IDS_BY_OWNER)


def find_attach_drop_causes(
    lines: DataFrame,
    employees: DataFrame,
    catalog: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    months: DataFrame | None = None,
) -> DataFrame:
    """Decompose each monthly attach rate drop into causes and a residual.

    A month's `explained_points` sum to its `drop_points`. Causes rank first, by descending
    contribution. The residual ranks last, with a `finding` of "widespread" if the remaining lines
    together dropped significantly, and "chance" otherwise.
    Months are analyzed independently, so `months` can select a subset by year and month_num.
    """
    spark = lines.sparkSession
    threshold = -log(false_positive_rate)
    materializer = IterativeMaterializer()
    with small_splits(spark):
        eligible_lines = materializer(_get_plan_eligible_lines(lines, catalog))
    with small_splits(spark, CELL_BYTES_PER_TASK):
        drops = materialize(_find_rate_drops(eligible_lines, months))
        cells = materializer(_aggregate_cells(eligible_lines, employees, drops))
    with small_splits(spark):
        findings = _search_causes(cells, drops, threshold)

    month_window = Window.partitionBy("month")
    rank_window = month_window.orderBy(
        col("finding") != "cause", desc("fall"), *DIMENSIONS
    )
    return union_all(findings).select(
        *month_columns(col("month")),
        row_number().over(rank_window).alias("place"),
        "finding",
        *DIMENSIONS,
        col("lines").alias("eligible_lines"),
        percent("plans", "lines").alias("attach_rate"),
        col("lines_before").alias("prev_eligible_lines"),
        percent("plans_before", "lines_before").alias("prev_attach_rate"),
        (100 * F.sum("fall").over(month_window)).alias("drop_points"),
        (100 * col("fall")).alias("explained_points"),
        "z_score",
    )


def _search_causes(
    cells: DataFrame, drops: DataFrame, threshold: float
) -> list[DataFrame]:
    """Return one DataFrame per iteration: its causes, plus residuals for months with no new cause."""
    with small_splits(cells.sparkSession, CELL_BYTES_PER_TASK):
        mixes_with_ids = _sum_counts(cells, *_MIX_KEY).withColumn(
            "mix", monotonically_increasing_id()
        )
        mixes = materialize(mixes_with_ids)
        maybe_broadcast = (
            broadcast if mixes.count() <= MAX_BROADCAST_MIXES else lambda df: df
        )
        owner_subtotals = _build_owner_subtotals(
            cells, maybe_broadcast(mixes.select(*_MIX_KEY, "mix"))
        )
    null_owner_cols = {
        name: lit(None).cast(cells.schema[name].dataType)
        for name in _GROUPING_SET_IDS_BY_OWNER
    }
    materialize_mixes = IterativeMaterializer()
    materialize_explained = IterativeMaterializer()
    materialize_members = IterativeMaterializer()
    findings = []
    explained_cells = None
    candidate_counts = {}
    while not findings or candidate_counts:
        month_totals = materialize(
            _add_drop_contributions(_sum_counts(mixes, "month").join(drops, "month"))
        )
        mix_ids = mixes.groupBy("month").agg(collect_list("mix").alias("tags"))
        slices = _slices(
            mixes,
            owner_subtotals,
            maybe_broadcast(
                mix_ids.join(_compute_min_slice_sizes(month_totals, threshold), "month")
            ),
            explained_cells,
        )
        causes = candidates = materialize(
            _find_candidate_slices(slices, month_totals, threshold)
        )
        if candidate_counts := dict(candidates.groupBy("slicing").count().collect()):
            members = _join_candidate_members(
                candidates,
                candidate_counts,
                mixes.withColumns(null_owner_cols),
                _CHAIN_GROUPING_SET_IDS,
            )
            if owner_set_ids := candidate_counts.keys() - _CHAIN_GROUPING_SET_IDS:
                owner_cells = _filter_cells_by_candidate_owners(
                    cells, candidates, candidate_counts
                ).join(maybe_broadcast(mixes.drop(*_COUNT_COLUMNS)), list(_MIX_KEY))
                if explained_cells is not None:
                    owner_cells = join_null_safe(
                        owner_cells,
                        explained_cells.select(*_CELL_KEY),
                        _CELL_KEY,
                        "left_anti",
                    )
                members = members.unionByName(
                    _join_candidate_members(
                        candidates,
                        candidate_counts,
                        owner_cells,
                        _DISTINCT_GROUPING_SET_IDS,
                    )
                )
            members = materialize_members(members)
            causes = materialize(_select_strongest_candidates(candidates, members))
            explained_members = _get_explained_members(members, causes)
            if owner_set_ids:
                newly_explained = explained_members.where("store IS NOT NULL")
                explained_cells = materialize_explained(
                    newly_explained
                    if explained_cells is None
                    else explained_cells.unionByName(newly_explained)
                )
            mixes = materialize_mixes(
                _subtract_explained_counts(mixes, explained_members, causes)
            )
        residuals = _build_residual_rows(
            month_totals.join(causes, "month", "left_anti"), threshold
        )
        labeled_causes = causes.withColumn("finding", lit("cause"))
        findings.append(labeled_causes.unionByName(residuals, allowMissingColumns=True))
    return findings


def _get_plan_eligible_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return plan-eligible sale lines with their month index, product category and brand."""
    eligible_lines = lines.where(
        f"{IS_PLAN_ELIGIBLE_SALE} AND {IS_VALID_MONTH}"
    ).select(
        month_index().alias("month"),
        text.store_name(col("store")).alias("store"),
        *("employee_id", "product_id"),
        col("protection_plan_sold").alias("plan"),
    )
    product_lookup = catalog.select("product_id", "category", "brand")
    return join_null_safe(eligible_lines, product_lookup, ["product_id"], "left").drop(
        "product_id"
    )


def _add_prior_month_counts(eligible_lines: DataFrame) -> DataFrame:
    """Explode each line into a count for its own month and a prior-month count for the next."""
    return eligible_lines.withColumn("later", explode(lit([0, 1]))).selectExpr(
        "month + later AS month",
        *("store", "category", "brand", "employee_id"),
        "1 - later AS lines",
        "(1 - later) * plan AS plans",
        "later AS lines_before",
        "later * plan AS plans_before",
    )


def _find_rate_drops(
    eligible_lines: DataFrame, target_months: DataFrame | None
) -> DataFrame:
    """Return months whose chain-wide rate dropped, with current and prior line counts and rates."""
    drops = (
        _sum_counts(_add_prior_month_counts(eligible_lines), "month")
        .selectExpr(
            "month",
            "lines AS all_lines",
            "lines_before AS all_before",
            "try_divide(plans, lines) AS rate",
            "try_divide(plans_before, lines_before) AS norm",
        )
        .where("rate < norm")
    )
    if target_months is None:
        return drops
    month_indexes = (
        target_months.where(IS_VALID_MONTH)
        .select(month_index().alias("month"))
        .distinct()
    )
    return drops.join(month_indexes, "month", "left_semi")


def _aggregate_cells(
    eligible_lines: DataFrame, employees: DataFrame, drops: DataFrame
) -> DataFrame:
    """Aggregate current and prior-month line and plan counts by month and all dimensions."""
    departments = keep_first(employees, ["employee_id"], EMPLOYEES.key)
    line_counts = _add_prior_month_counts(eligible_lines).join(
        drops, "month", "left_semi"
    )
    cells = _sum_counts(
        line_counts, "month", "store", "category", "brand", "employee_id"
    )
    cells = join_null_safe(
        cells, departments.select("employee_id", "department"), ["employee_id"], "left"
    )
    return cells.fillna(UNKNOWN, _DIMENSION_COLUMNS)


def _add_drop_contributions(df: DataFrame) -> DataFrame:
    """Add each row's contribution to the drop and its variance, given counts and chain metrics.

    Variance is estimated from both the chain's rate (expected) and the row's own lines (observed),
    because either estimate alone would be too low for some small slices.
    """
    return df.selectExpr(
        "*",
        """(plans_before - norm * lines_before) / all_before - (plans - norm * lines) / all_lines
            AS fall""",
        """(rate + norm) / 2 * (1 - (rate + norm) / 2)
            * (lines / pow(all_lines, 2) + lines_before / pow(all_before, 2))
            AS expected_variance""",
        """(plans * (1 - 2 * norm) + lines * norm * norm) / pow(all_lines, 2)
            + (plans_before * (1 - 2 * norm) + lines_before * norm * norm) / pow(all_before, 2)
            AS observed_variance""",
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _negate_counts(df: DataFrame) -> DataFrame:
    return df.withColumns({name: -col(name) for name in _COUNT_COLUMNS})


def _build_owner_subtotals(cells: DataFrame, mixes: DataFrame) -> list[Subtotals]:
    """Materialize the cells once by seller and once by store, which covers nearly all slices.

    Store cells are pre-aggregated across sellers, so each store has at most one row per mix.
    """
    cells_per_month = materialize(cells.groupBy("month").count())
    cells_by_owner = {
        "employee_id": cells,
        "store": _sum_counts(cells, *_MIX_KEY, "store"),
    }

    def build_subtotals(owner_col: str) -> Subtotals:
        grouping_sets = {
            set_id: GROUPING_SETS[set_id]
            for set_id in _GROUPING_SET_IDS_BY_OWNER[owner_col]
        }
        spec = GroupingSpec(
            "month",
            owner_col,
            "mix",
            grouping_sets,
            _COUNT_COLUMNS,
            ("lines", "lines_before"),
        )
        return Subtotals(
            cells_by_owner[owner_col].join(mixes, list(_MIX_KEY)), spec, cells_per_month
        )

    return list(map(build_subtotals, _GROUPING_SET_IDS_BY_OWNER))


def _slices(
    mixes: DataFrame,
    owner_subtotals: list[Subtotals],
    month_filters: DataFrame,
    explained_cells: DataFrame | None,
) -> DataFrame:
    """Aggregate counts per slice. Slices too small to be significant only add to `groups`."""
    slices = _sum_counts(
        _explode_grouping_sets(mixes, _CHAIN_GROUPING_SET_IDS), *_SLICE_KEY
    ).withColumn("groups", lit(1))
    for subtotals in owner_subtotals:
        owner_slices = subtotals.sums(
            month_filters,
            None if explained_cells is None else _negate_counts(explained_cells),
        )
        slices = slices.unionByName(owner_slices, allowMissingColumns=True)
    return slices


def _explode_grouping_sets(cells: DataFrame, set_ids: Sequence[int]) -> DataFrame:
    """Emit each row once per grouping set, with its slice key and the original row as `cell`."""

    def dimension_column(name: str) -> Column:
        set_ids_sql = ", ".join(
            str(set_id) for set_id in set_ids if name in GROUPING_SETS[set_id]
        )
        return expr(
            f"if(slicing IN ({set_ids_sql}), {name}, NULL)" if set_ids_sql else "NULL"
        ).alias(name)

    exploded_ids = expr(
        f"explode(cast(array({', '.join(map(str, set_ids))}) AS array<int>))"
    )
    cell = struct(*cells.columns).alias("cell")
    exploded_cells = cells.withColumn("slicing", exploded_ids)
    return exploded_cells.select(
        "month", "slicing", *map(dimension_column, DIMENSIONS), *_COUNT_COLUMNS, cell
    )


def _adjusted_neg_log_p_value(num_tests: Column) -> Column:
    """Approximate the negative log p-value of `z_score`, Bonferroni-corrected for `num_tests`."""
    neg_log_p = expr("z_score * z_score / 2 + ln(z_score * sqrt(2 * pi()))")
    # Round so that floating-point summation order cannot break ties between slices with the same lines.
    return F.round(neg_log_p - F.log(num_tests), 6)


def _add_z_scores(slices: DataFrame, month_totals: DataFrame) -> DataFrame:
    """Add a `z_score` to slices that dropped and are a proper subset of the month's remaining lines."""
    month_total = struct("lines", "lines_before", "fall", "expected_variance").alias(
        "whole"
    )
    variance_share = expr("expected_variance / whole.expected_variance")
    std_error = sqrt(
        greatest("expected_variance", "observed_variance") * (1 - variance_share)
    )
    is_testable = expr(
        "fall > 0 AND lines + lines_before < whole.lines + whole.lines_before"
    )
    z_score = try_divide(col("fall") - variance_share * col("whole.fall"), std_error)
    joined = slices.join(
        broadcast(month_totals.select("month", *_CHAIN_METRIC_COLUMNS, month_total)),
        "month",
    )
    return _add_drop_contributions(joined).withColumn(
        "z_score", when(is_testable, z_score)
    )


def _compute_min_slice_sizes(month_totals: DataFrame, threshold: float) -> DataFrame:
    """Compute a per-month lower bound on the line count a slice needs to exceed `threshold`.

    The drop contribution of n lines is at most sqrt(n) times their observed standard error, and
    their share of the month's variance is at most n * u, where u is the largest share of one line.
    If the month as a whole rose by r standard errors, then
    z * z <= n * (1 + r * sqrt(u)) ** 2 / (1 - n * u).
    """
    adjusted_threshold = threshold + log(len(GROUPING_SETS))
    z_squared = (
        2 * adjusted_threshold - log(4 * pi * adjusted_threshold)
        if adjusted_threshold > 2
        else 0
    )
    max_line_share = expr("""pow(least(all_lines, all_before), -2)
            / (lines / pow(all_lines, 2) + lines_before / pow(all_before, 2))""")
    increase_z_score = expr("greatest(-fall, 0) / sqrt(expected_variance)")
    min_size = z_squared / (
        (1 + increase_z_score * sqrt(max_line_share)) ** 2 + z_squared * max_line_share
    )
    return month_totals.select("month", floor(min_size).alias("min_size"))


def _find_candidate_slices(
    slices: DataFrame, month_totals: DataFrame, threshold: float
) -> DataFrame:
    """Return slices with a significant drop after Bonferroni correction, each with a unique ID.

    A slice that would miss the threshold even as the only one in its grouping set counts toward
    the number of tests but is not materialized.
    """
    may_be_significant = _adjusted_neg_log_p_value(lit(len(GROUPING_SETS))) > threshold
    candidate = when(may_be_significant, struct(*DIMENSIONS, *_COUNT_COLUMNS)).alias(
        "candidate"
    )
    grouped = _add_z_scores(slices, month_totals).groupBy("month", "slicing", candidate)
    slice_counts = materialize(grouped.agg(F.sum("groups").alias("groups")))
    tests_per_set = slice_counts.groupBy("month", "slicing").agg(
        F.sum("groups").alias("alike")
    )
    candidates = slice_counts.where("candidate IS NOT NULL").select(
        "month", "slicing", "candidate.*"
    )
    return (
        join_null_safe(
            _add_z_scores(candidates, month_totals),
            broadcast(tests_per_set),
            ["month", "slicing"],
        )
        .withColumn(
            "surprise", _adjusted_neg_log_p_value(col("alike") * len(GROUPING_SETS))
        )
        .where(col("surprise") > threshold)
        .select(*_SLICE_KEY, *_COUNT_COLUMNS, "fall", "z_score", "surprise")
        .withColumn("suspect", monotonically_increasing_id())
    )


def _broadcast_if_small(df: DataFrame, candidate_counts: dict[int, int]) -> DataFrame:
    """Broadcast `df` if the candidate count across all grouping sets is within the limit."""
    return (
        broadcast(df) if sum(candidate_counts.values()) <= MAX_BROADCAST_SLICES else df
    )


def _filter_cells_by_candidate_owners(
    cells: DataFrame, candidates: DataFrame, candidate_counts: dict[int, int]
) -> DataFrame:
    """Keep the cells of sellers and stores that have at least one candidate slice."""
    flag_cols = []
    for owner_col, set_ids in _GROUPING_SET_IDS_BY_OWNER.items():
        if candidate_counts.keys() & set_ids:
            flag_cols.append(f"suspect_{owner_col}")
            owners = candidates.where(col("slicing").isin(set_ids)).select(
                "month", owner_col
            )
            owners = owners.distinct().withColumn(flag_cols[-1], lit(True))
            cells = join_null_safe(
                cells,
                _broadcast_if_small(owners, candidate_counts),
                ["month", owner_col],
                "left",
            )
    return cells.where(" OR ".join(flag_cols)).drop(*flag_cols)


def _join_candidate_members(
    candidates: DataFrame,
    candidate_counts: dict[int, int],
    cells: DataFrame,
    set_ids: Sequence[int],
) -> DataFrame:
    """Join each cell or mix to every candidate that contains it in the given grouping sets.

    Two overlapping candidates share a mix if both are chain-wide, and a cell otherwise.
    """
    candidate_keys = _broadcast_if_small(
        candidates.select(*_SLICE_KEY, "suspect", "surprise"), candidate_counts
    )
    members = join_null_safe(
        _explode_grouping_sets(cells, sorted(candidate_counts.keys() & set_ids)),
        candidate_keys,
        _SLICE_KEY,
    )
    return members.select("suspect", "surprise", "slicing", "cell.*")


def _select_strongest_candidates(
    candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Keep candidates that are the most significant in every one of their cells.

    Ties go to the lowest grouping set ID, which favors fewer dimensions.
    """
    rank_window = Window.partitionBy(*_CELL_KEY).orderBy(desc("surprise"), "slicing")
    outranked = members.select(
        "suspect", row_number().over(rank_window).alias("rank")
    ).where("rank > 1")
    return candidates.join(
        outranked.select("suspect").distinct(), "suspect", "left_anti"
    )


def _get_explained_members(members: DataFrame, causes: DataFrame) -> DataFrame:
    """Return the mixes of chain-wide causes and the cells of other causes, counting each line once."""
    members_at_grain = members.where(
        col("slicing").isin(_CHAIN_GROUPING_SET_IDS) == isnull("store")
    )
    return members_at_grain.join(causes, "suspect", "left_semi").select(
        *_MIX_KEY, *_CELL_KEY, *_COUNT_COLUMNS
    )


def _subtract_explained_counts(
    mixes: DataFrame, explained_members: DataFrame, causes: DataFrame
) -> DataFrame:
    """Subtract explained counts from the mixes, keeping non-empty mixes in months with a cause."""
    remaining = _sum_counts(
        mixes.union(_negate_counts(explained_members).select(*mixes.columns)),
        *_MIX_KEY,
        "mix",
    )
    months = broadcast(causes.select("month").distinct())
    return remaining.where("lines + lines_before > 0").join(
        months, "month", "left_semi"
    )


def _build_residual_rows(months: DataFrame, threshold: float) -> DataFrame:
    finding = when(
        _adjusted_neg_log_p_value(lit(2)) > threshold, "widespread"
    ).otherwise("chance")
    scored = months.withColumn("z_score", expr("fall / sqrt(expected_variance)"))
    return scored.withColumn("finding", finding)


def attach_drop_root_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the causes of each attach rate drop by store, department, category, brand and seller."""
    data = RetailData(spark, input_dir)
    return find_attach_drop_causes(data.lines(), data.employees(), data.catalog())


def next_quarter_attach_drops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the causes of attach rate drops in a new POS export before its warehouse load."""
    data = RetailData(spark, input_dir)
    with small_splits(spark):
        export_lines = materialize(
            LINES.clean(InputFolder(spark, input_dir).raw(NEXT_QUARTER))
        )
    lines = data.lines().union(export_lines)
    return find_attach_drop_causes(
        lines, data.employees(), data.catalog(), months=export_lines
    )
