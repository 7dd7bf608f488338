"""Spark SQL definitions of the seven business views.

Views reference their sources as `{lines}`, `{employees}` or `{monthly}`. The same SQL template is
stored in the catalog, with table names substituted, and run against DataFrames by the reports.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.kpis import RATES, TOTALS
from tillhouse.functions.ratios import AMOUNT_TYPE, mean_sql, percent_sql, ratio_sql

# Columns that distinguish rows sharing an employee id and month, in sort order.
PROFILE_COLUMNS = (
    "first_name",
    "last_name",
    "employment_type",
    "position",
    "department",
)

# The six monthly metrics and the lag column name for each.
METRICS = ("total_sales", "sales_per_hour", *RATES)
LAG_COLUMNS = {
    "total_sales": "prev_total_sales",
    "sales_per_hour": "prev_sales_per_hr",
    "protection_attach_rate": "prev_protection_attach_rate",
    "service_attach_rate": "prev_service_attach_rate",
    "membership_attach": "prev_membership_attach",
    "returns_rate": "prev_returns_rate",
}
LOWER_IS_BETTER = ("returns_rate",)

# Metrics whose latest changes determine an employee's overall trend by majority vote.
TREND_METRICS = ("sales_per_hour", "protection_attach_rate", "service_attach_rate")

# Percent rank thresholds and the label for coaching targets.
STRONG_SELLER_RANK = 0.70
WEAK_ATTACH_RANK = 0.30
COACHING_REASON = "High seller - Low attach"

# Width of the value bands used for ranking. Each holds at most 10,000 distinct two-decimal values.
RANK_BAND_WIDTH = 100


@dataclass(frozen=True)
class View:
    """A named SQL query. `sales_column` is its revenue column, if it has one."""

    name: str
    sales_column: str | None
    sql: str
    layer: str = "gold"

    def reads(self, source: str) -> bool:
        return f"{{{source}}}" in self.sql

    def over(self, **sources: DataFrame) -> DataFrame:
        """Run the view's query against the given source DataFrames."""
        return next(iter(sources.values())).sparkSession.sql(self.sql, **sources)


def _comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def _aliased_columns_sql(expressions: Mapping[str, str]) -> str:
    return _comma_join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _null_safe_join_condition(left: str, right: str, *columns: str) -> str:
    return " AND ".join(f"{left}.{name} <=> {right}.{name}" for name in columns)


def all_time_aggregates() -> dict[str, str]:
    """Return SQL aggregates for an employee's month count and mean, best and worst metrics."""
    aggregates = {"months_recorded": "count(*)"}
    for metric in METRICS:
        best, worst = ("min", "max") if metric in LOWER_IS_BETTER else ("max", "min")
        aggregates[f"avg_{metric}"] = mean_sql(metric)
        aggregates[f"best_{metric}"] = f"{best}({metric})"
        aggregates[f"worst_{metric}"] = f"{worst}({metric})"
    return aggregates


def with_month_ranks(source_sql: str, rank_filter: str = "true") -> str:
    """Build SQL that adds the peer count and two within-month percent ranks to monthly rows.

    A percent_rank window would sort a whole month in one task. Instead, the query counts rows per
    value, takes running totals within value bands, and shuffles only the band sizes by month.

    Rows are kept only if their `standing` passes `rank_filter` for each `metric`. Filtering with a
    generator blocks pushdown of each join's metric predicate, so both joins reuse the same shuffles.
    """
    partition_keys = "year, month_num, metric"
    return f"""
        WITH tallies AS (
            SELECT {partition_keys}, value, floor(value / {RANK_BAND_WIDTH}) AS band, count(*) AS size
            FROM {{monthly}} UNPIVOT INCLUDE NULLS (
                value FOR metric IN (sales_per_hour AS sales, protection_attach_rate AS attach)
            )
            GROUP BY {partition_keys}, value
        ),
        bands AS (
            SELECT {partition_keys}, band,
                sum(size) OVER (PARTITION BY {partition_keys} ORDER BY band) - size AS below_band,
                sum(size) OVER (PARTITION BY {partition_keys}) AS peer_count
            FROM (SELECT {partition_keys}, band, sum(size) AS size FROM tallies GROUP BY ALL)
        ),
        placed AS (
            SELECT *, sum(size) OVER (PARTITION BY {partition_keys}, band ORDER BY value) - size
                AS below_in_band
            FROM tallies
        ),
        standings AS (
            SELECT placed.*, peer_count,
                double(coalesce({ratio_sql("below_band + below_in_band", "peer_count - 1")}, 0))
                    AS standing
            FROM placed JOIN bands
                ON {_null_safe_join_condition("placed", "bands", "year", "month_num", "metric", "band")}
        ),
        picked AS (
            SELECT inline(
                if({rank_filter}, array(struct({partition_keys}, value, peer_count, standing)), NULL)
            )
            FROM standings
        )
        SELECT own.*, sales.peer_count,
            sales.standing AS sales_per_hour_rank, attach.standing AS protection_attach_rank
        FROM {source_sql} own
        JOIN picked sales ON sales.metric = 'sales'
            AND sales.value <=> sales_per_hour
            AND {_null_safe_join_condition("sales", "own", "year", "month_num")}
        JOIN picked attach ON attach.metric = 'attach'
            AND attach.value <=> protection_attach_rate
            AND {_null_safe_join_condition("attach", "own", "year", "month_num")}"""


def _lagged_metrics_sql() -> str:
    """Build SQL that adds the metrics of the employee id's previous row to each monthly row.

    Many people may share an id, so lags are first computed within each month to limit skew. Only
    each month's first and last rows then share the employee's main window partition; the rows in
    between are spread across other partitions by the `lane` column.
    """
    within_month_lags = {
        f"near_{metric}": f"lag({metric}) OVER same_month" for metric in METRICS
    }
    overall_lags = {
        lag_column: f"if(place_in_month = 1, lag({metric}) OVER timeline, near_{metric})"
        for metric, lag_column in LAG_COLUMNS.items()
    }
    return f"""(
        SELECT * EXCEPT ({_comma_join(within_month_lags)}, lane), {_aliased_columns_sql(overall_lags)}
        FROM (
            SELECT *, {_aliased_columns_sql(within_month_lags)}, row_number() OVER same_month AS place_in_month,
                if(lead(true) OVER same_month, row_number() OVER same_month, 1) AS lane
            FROM {{monthly}}
            WINDOW same_month AS (
                PARTITION BY year, month_num, employee_id ORDER BY {_comma_join(PROFILE_COLUMNS)}
            )
        )
        WINDOW timeline AS (PARTITION BY employee_id, lane ORDER BY year, month_num, place_in_month)
    )"""


def _lag_and_change_sql(metric: str) -> str:
    return f"{LAG_COLUMNS[metric]}, cast({metric} - {LAG_COLUMNS[metric]} AS {AMOUNT_TYPE}) AS chg_{metric}"


def _majority_vote_sql(comparison: str) -> str:
    votes = (
        f"if({metric} {comparison} {LAG_COLUMNS[metric]}, 1, 0)"
        for metric in TREND_METRICS
    )
    return f"{' + '.join(votes)} > {len(TREND_METRICS) // 2}"


def _build_staff_summary_view(name: str, sales_column: str, group: str) -> View:
    """Build a view of headcount, revenue and unweighted means of employee metrics per group."""
    means = {
        f"avg_{metric}": mean_sql(metric)
        for metric in METRICS
        if metric != "total_sales"
    }
    sql = f"""
        SELECT {group}, count(DISTINCT employee_id) AS employee_count,
            cast(sum(total_sales) AS {AMOUNT_TYPE}) AS {sales_column}, {_aliased_columns_sql(means)}
        FROM {{monthly}}
        GROUP BY {group}"""
    return View(name, sales_column, sql)


# Aggregate lines before joining to employees, so a high-volume id does not become a hot key. A
# line counts once for each employee row with its id, which multiplies amounts but not rates.
# Clean ids are never null; the join is null-safe so that a skewed id can be split across tasks.
EMPLOYEE_MONTHLY = View(
    "vw_employee_monthly",
    "total_sales",
    f"""
    SELECT month_num, year, employee_id, {_comma_join(PROFILE_COLUMNS)}, hours_worked,
        cast(total_sales * copies AS {AMOUNT_TYPE}) AS total_sales,
        {ratio_sql("sales_before_returns * copies", "hours_worked")} AS sales_per_hour,
        {_aliased_columns_sql(RATES)}
    FROM (SELECT year, month_num, employee_id, {_aliased_columns_sql(TOTALS)} FROM {{lines}} GROUP BY ALL)
    JOIN (
        SELECT employee_id AS listed_id, {_comma_join(PROFILE_COLUMNS)}, count(*) AS copies
        FROM {{employees}} GROUP BY ALL
    ) ON employee_id <=> listed_id""",
)

PRODUCT_PERFORMANCE = View(
    "vw_product_performance",
    "total_sales",
    f"""
    SELECT year, month_num, product_id, product_name, total_sales, total_quantity,
        eligible_lines AS total_eligible_units, plans_sold AS total_protection_sold,
        {RATES["protection_attach_rate"]} AS protection_attach_rate,
        {percent_sql("return_count", "total_quantity")} AS returns_rate
    FROM (
        SELECT year, month_num, product_id, product_name, {_aliased_columns_sql(TOTALS)}
        FROM {{lines}} GROUP BY ALL
    )""",
)

_NEEDS_COACHING = f"if(metric = 'sales', standing >= {STRONG_SELLER_RANK}, standing <= {WEAK_ATTACH_RANK})"
COACHING_TARGETS = View(
    "vw_coaching_targets",
    None,
    f"""
    SELECT year, month_num, employee_id, first_name, last_name, position, department,
        sales_per_hour, sales_per_hour_rank, prev_sales_per_hr AS prev_mth_sales_per_hour,
        cast(sales_per_hour - prev_sales_per_hr AS {AMOUNT_TYPE}) AS sales_per_hour_change,
        protection_attach_rate, protection_attach_rank,
        prev_protection_attach_rate AS prev_mth_protection_attach,
        cast(protection_attach_rate - prev_protection_attach_rate AS {AMOUNT_TYPE}) AS protection_change,
        CASE sign(protection_change) WHEN 1 THEN 'Improving' WHEN -1 THEN 'Declining' ELSE 'Stable'
            END AS attach_trend,
        '{COACHING_REASON}' AS coaching_reason
    FROM ({with_month_ranks(_lagged_metrics_sql(), _NEEDS_COACHING)})
    WHERE protection_attach_rate > 0""",
)

EMPLOYEE_TREND = View(
    "vw_employee_trend",
    "total_sales",
    f"""
    SELECT year, month_num, employee_id, first_name, last_name, department,
        {_comma_join(f"{metric}, {_lag_and_change_sql(metric)}" for metric in LAG_COLUMNS)}
    FROM {_lagged_metrics_sql()}""",
)

# Compute the latest row and the all-time metrics in one aggregation to avoid a join.
# Spark does not prune fields of the `latest` struct, so revenue is selected separately with the
# same ordering. A revenue-only query can then skip the other metrics and the lag windows.
EMPLOYEE_SCORECARD = View(
    "vw_employee_scorecard",
    "total_sales",
    f"""
    WITH careers AS (
        SELECT employee_id, max_by(struct(*), struct(year, month_num, place_in_month)) AS latest,
            max_by(total_sales, struct(year, month_num, {_comma_join(PROFILE_COLUMNS)})) AS total_sales,
            struct({_aliased_columns_sql(all_time_aggregates())}) AS all_time
        FROM {_lagged_metrics_sql()}
        GROUP BY employee_id
    )
    SELECT employee_id, first_name, last_name, department, position, employment_type,
        year AS latest_year, month_num AS latest_month_num, hours_worked, {_comma_join(METRICS)},
        {_comma_join(map(_lag_and_change_sql, LAG_COLUMNS))},
        all_time.*,
        CASE WHEN {_majority_vote_sql(">")} THEN 'Improving' WHEN {_majority_vote_sql("<")} THEN 'Declining'
            ELSE 'Stable / Mixed' END AS overall_trend
    FROM (
        SELECT employee_id, total_sales, latest.* EXCEPT (employee_id, total_sales), all_time
        FROM careers
    )""",
)

DEPARTMENT_SUMMARY = _build_staff_summary_view(
    "vw_department_summary",
    "department_total_sales",
    group="year, month_num, department",
)
STORE_MONTHLY = _build_staff_summary_view(
    "vw_store_monthly", "store_total_sales", group="year, month_num"
)

# Listed in dependency order: each view follows the views it reads.
VIEWS = (
    EMPLOYEE_MONTHLY,
    PRODUCT_PERFORMANCE,
    COACHING_TARGETS,
    EMPLOYEE_TREND,
    EMPLOYEE_SCORECARD,
    DEPARTMENT_SUMMARY,
    STORE_MONTHLY,
)
