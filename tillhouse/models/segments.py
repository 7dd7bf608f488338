"""K-means clustering of employees into four selling styles.

`pyspark.ml`'s k-means does not accept initial centers. This implementation starts from the split a
manager would make by hand, above or below the median on sales and on protection attach rate, so
its result is never worse than that baseline.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
)

from tillhouse.plans.dataset import RetailData
from tillhouse.reports.employees import compute_all_time_stats
from tillhouse.storage.scratch import materialize

FEATURES = (
    "avg_sales_per_hour",
    "avg_protection_attach_rate",
    "avg_membership_attach",
    "avg_service_attach_rate",
)
NUM_SEGMENTS = 4
MIN_MONTHS = 3

# Stop once another iteration would reassign at most this fraction of the employees.
CONVERGENCE_THRESHOLD = 0.015
MAX_PASSES = 200

# Squared distances up to this value are treated as floating-point noise.
DISTANCE_EPSILON = 1e-20

_SCALED_FEATURES = [f"scaled_{name}" for name in FEATURES]


def cluster_employees(stats: DataFrame) -> DataFrame:
    """Return the four features and a segment (0 to 3) for each employee with enough history."""
    eligible = stats.where(col("months_recorded") >= MIN_MONTHS).select(
        "employee_id", *FEATURES
    )
    points, assignment = _standardize_and_initialize(materialize(eligible.dropna()))
    segments = _summarize_segments(points, assignment, before=assignment)
    iteration = 0
    while segments:
        if (iteration := iteration + 1) > MAX_PASSES:
            raise ArithmeticError(f"the segments did not settle in {MAX_PASSES} passes")
        centers = _update_centers(segments)
        next_assignment = _assign_nearest_center(centers)
        none_reseeded = len(centers) == len(segments)
        segments = _summarize_segments(points, next_assignment, before=assignment)
        reassigned = sum(row.moved for row in segments)
        total = sum(row.size for row in segments)
        if none_reseeded and reassigned <= CONVERGENCE_THRESHOLD * total:
            break
        assignment = next_assignment
    return points.select(
        "employee_id", *FEATURES, assignment["segment"].alias("segment")
    )


def _standardize_and_initialize(employees: DataFrame) -> tuple[DataFrame, Column]:
    """Return the employees with z-scored features, and an initial assignment by median split."""
    feature_cols = [col(name).cast("double") for name in FEATURES]
    feature_stats = employees.agg(
        *(
            struct(avg(c), stddev_pop(c), percentile_approx(c, 0.5))
            for c in feature_cols
        )
    ).first()
    scaled_cols, above_median = {}, []
    for scaled_name, value, (mean, stddev, median) in zip(
        _SCALED_FEATURES, feature_cols, feature_stats
    ):
        scaled_cols[scaled_name] = (value - mean) / stddev if stddev else lit(0.0)
        above_median.append((value > median).cast("int"))
    quadrant = 2 * above_median[0] + above_median[1]
    assignment = struct(
        expr(_squared_distance_sql([0.0] * len(_SCALED_FEATURES))),
        quadrant.alias("segment"),
    )
    return employees.withColumns(scaled_cols), assignment


def _squared_distance_sql(center: Sequence[float]) -> str:
    squares = (
        f"pow({name} - {coord!r}D, 2)" for name, coord in zip(_SCALED_FEATURES, center)
    )
    return f"{' + '.join(squares)} AS distance"


def _assign_nearest_center(centers: Mapping[int, Sequence[float]]) -> Column:
    """Return a struct of the squared distance to the nearest center and that center's segment."""
    candidates = (
        f"struct({_squared_distance_sql(center)}, {segment} AS segment)"
        for segment, center in centers.items()
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _summarize_segments(
    points: DataFrame, placement: Column, before: Column
) -> list[Row]:
    """Collect each non-empty segment's size, reassignment count, mean and farthest point."""
    assigned = points.select(
        *_SCALED_FEATURES, placement.alias("now"), before["segment"].alias("was")
    )
    return (
        assigned.groupBy("now.segment")
        .agg(
            count("*").alias("size"),
            expr("count_if(now.segment <> was) AS moved"),
            array(*map(avg, _SCALED_FEATURES)).alias("center"),
            F.max(
                struct("now.distance", array(*_SCALED_FEATURES).alias("point"))
            ).alias("farthest"),
        )
        .collect()
    )


def _update_centers(segments: Sequence[Row]) -> dict[int, Sequence[float]]:
    """Return the segment means, reseeding one empty segment at the point farthest from its center."""
    centers = {row.segment: row.center for row in segments}
    empty_segments = sorted(set(range(NUM_SEGMENTS)) - set(centers))
    distance, point = max(row.farthest for row in segments)
    if empty_segments and distance > DISTANCE_EPSILON:
        centers[empty_segments[0]] = point
    return centers


def employee_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster employees into four selling styles so that coaching can be planned per style."""
    return cluster_employees(
        compute_all_time_stats(RetailData(spark, input_dir).monthly())
    )
