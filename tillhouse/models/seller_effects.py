"""Seller performance adjusted for product mix, by ridge regression on seller and product effects.

Given the seller effects, each product's optimal effect is a regularized mean. Substituting it
leaves one linear system in the seller effects, which the conjugate gradient method solves in a few
passes over the (seller, product) counts. All vectors are columns of one DataFrame; only scalars
such as their dot products are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.kpis import IS_PLAN_ELIGIBLE_SALE, totals
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.dataset import RetailData
from tillhouse.storage.scratch import IterativeMaterializer, materialize

# Regularization strength: the weight of the squared effects in the loss.
L2_PENALTY = 10.0

# Every adjusted rate is guaranteed to be within one of these tolerances of the exact solution.
RELATIVE_TOLERANCE = 5e-4
ABSOLUTE_TOLERANCE = 1e-12
MAX_PASSES = 500


def compute_adjusted_attach_rates(lines: DataFrame) -> DataFrame:
    """Return each seller's line count, plans sold and attach rate adjusted for product mix."""
    counts = materialize(
        lines.where(f"{IS_PLAN_ELIGIBLE_SALE} AND product_id IS NOT NULL")
        .groupBy("employee_id", "product_id")
        .agg(*totals("line_count", "plans_sold"))
    )
    base_rate = counts.agg(F.sum("plans_sold") / F.sum("line_count")).first()[0] or 0.0
    excess_plans = col("plans_sold") - base_rate * col("line_count")
    sellers = _aggregate_by_seller(
        counts,
        _fit_product_effects(counts, excess_plans),
        F.sum("line_count").alias("line_count"),
        F.sum("plans_sold").alias("plans_sold"),
        F.sum(excess_plans - expr("line_count * product_effect")).alias("residual"),
        expr(
            f"sum(line_count * (1 - line_count / product_weight)) + {L2_PENALTY} AS diagonal"
        ),
    )
    return _solve_seller_effects(counts, sellers, base_rate).select(
        "employee_id",
        "line_count",
        "plans_sold",
        (100 * (base_rate + col("effect"))).alias("adjusted_attach_rate"),
    )


def _fit_product_effects(counts: DataFrame, residual: Column) -> DataFrame:
    """Fit each product's effect to the residual plan counts of its (seller, product) rows."""
    weight = F.sum("line_count") + L2_PENALTY
    return counts.groupBy("product_id").agg(
        weight.alias("product_weight"),
        (F.sum(residual) / weight).alias("product_effect"),
    )


def _aggregate_by_seller(
    counts: DataFrame, products: DataFrame, *aggs: Column
) -> DataFrame:
    return (
        join_null_safe(counts, products, ["product_id"])
        .groupBy("employee_id")
        .agg(*aggs)
    )


def _add_matrix_vector_product(counts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add `response`, the product of the system matrix and the `direction` vector."""
    joined = join_null_safe(
        counts, sellers.select("employee_id", "direction"), ["employee_id"]
    )
    products = _fit_product_effects(joined, expr("line_count * direction"))
    absorbed = _aggregate_by_seller(
        counts, products, expr("sum(line_count * product_effect) AS absorbed")
    )
    response = expr(f"(line_count + {L2_PENALTY}) * direction - absorbed")
    return (
        sellers.join(absorbed, "employee_id")
        .withColumn("response", response)
        .drop("absorbed")
    )


def _solve_seller_effects(
    counts: DataFrame, sellers: DataFrame, base_rate: float
) -> DataFrame:
    """Add each seller's effect, using the Jacobi-preconditioned conjugate gradient method.

    The matrix is diagonally dominant by a margin of at least the L2 penalty, so the error of each
    effect is bounded by the largest absolute residual divided by the penalty.
    """
    effect = col("effect")
    residual = col("residual")
    direction = col("direction")
    scaled_residual = residual / col("diagonal")
    checkpoint = IterativeMaterializer()
    sellers = checkpoint(
        sellers.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    )
    prev_squared_norm = float("inf")
    for _ in range(MAX_PASSES):
        squared_norm, error_bound, min_rate = sellers.agg(
            F.sum(residual * scaled_residual),
            F.max(F.abs(residual)) / L2_PENALTY,
            F.min(F.abs(base_rate + effect)),
        ).first()
        if not error_bound or error_bound <= max(
            RELATIVE_TOLERANCE * min_rate, ABSOLUTE_TOLERANCE
        ):
            return sellers
        next_direction = scaled_residual + squared_norm / prev_squared_norm * direction
        sellers = checkpoint(
            _add_matrix_vector_product(
                counts, sellers.withColumn("direction", next_direction)
            )
        )
        step = squared_norm / sellers.agg(F.sum(direction * col("response"))).first()[0]
        sellers = sellers.withColumns(
            {
                "effect": effect + step * direction,
                "residual": residual - step * col("response"),
            }
        )
        prev_squared_norm = squared_norm
    raise ArithmeticError(f"the seller effects did not converge in {MAX_PASSES} passes")


def seller_attach_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each seller's protection attach rate, controlling for the products they sold."""
    return compute_adjusted_attach_rates(RetailData(spark, input_dir).measured_lines())
