"""Propensity models for protection plan attachment and returns.

The model is additive in log odds: an intercept plus one effect per value of each feature. Features
are fitted sequentially, each on the residuals of the previous ones. Effects are shrunk according to
their sample size and the variance between the feature's values (empirical Bayes). They are kept in
DataFrames, so the number of sellers and products is not limited by a single machine's memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    month,
    try_divide,
    zeroifnull,
)

from tillhouse.functions.kpis import IS_PLAN_ELIGIBLE_SALE, IS_SALE_OR_RETURN
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.cleaning import LINES
from tillhouse.plans.dataset import RetailData
from tillhouse.storage.scratch import materialize

# Models are trained on lines before this date and score the lines on or after it.
HOLDOUT_START_DATE = date(2025, 1, 1)

# Log odds are clipped to this magnitude to keep probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 15.0

# When estimating the prior variance, feature values with a variance above this get roughly equal
# weight, so a single high-volume seller cannot dominate the estimate.
FULL_WEIGHT_VARIANCE = 10.0


@dataclass(frozen=True)
class LogOddsModel:
    """An additive log-odds model with an intercept and one effect lookup table per feature."""

    base: float
    effects: tuple[tuple[str, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, features: Sequence[str]
    ) -> "LogOddsModel":
        """Fit the model to a 0/1 label, with one pass over the training data per feature."""
        total, positives = train_df.agg(
            count("*"), count_if(col(label_col) == 1)
        ).first()
        model = cls(base=log((positives + 0.5) / (total - positives + 0.5)))
        for feature in features:
            effects = _fit_effects(
                model.predict(train_df, "expected"), label_col, feature
            )
            model = replace(model, effects=(*model.effects, (feature, effects)))
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability to each row. Unseen feature values have zero effect."""
        df = df.withColumn(output_col, lit(self.base))
        for feature, effects in self.effects:
            df = join_null_safe(df, effects, [feature], "left")
            df = df.withColumn(output_col, col(output_col) + zeroifnull("effect")).drop(
                "effect"
            )
        log_odds = greatest(
            least(col(output_col), lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS)
        )
        return df.withColumn(output_col, 1 / (1 + exp(-log_odds)))


def _log_odds(positives: Column, total: Column) -> Column:
    return F.log(try_divide(positives, total - positives))


def _fit_effects(scored: DataFrame, label_col: str, feature: str) -> DataFrame:
    stats = materialize(
        scored.groupBy(feature).agg(
            count("*").alias("size"),
            F.sum(label_col).alias("observed"),
            F.sum("expected").alias("expected"),
            expr("sum(expected * (1 - expected)) AS variance"),
        )
    )
    size, observed, expected, variance = map(
        col, ("size", "observed", "expected", "variance")
    )

    # Estimate the variance of the true effects from the squared residuals beyond binomial noise.
    weight = (variance + FULL_WEIGHT_VARIANCE) ** -2
    excess_variance = F.sum(weight * ((observed - expected) ** 2 - variance))
    (prior_variance,) = stats.agg(
        try_divide(excess_variance, F.sum(weight * variance**2))
    ).first()
    signal_to_noise = max(prior_variance or 0.0, 0.0) * variance

    shrunk_positives = expected + (observed - expected) * signal_to_noise / (
        1 + signal_to_noise
    )
    # Lines with heterogeneous odds need a larger shift than their pooled rate suggests.
    correction = expected * (size - expected) / (size * variance)
    effect = (
        _log_odds(shrunk_positives, size) - _log_odds(expected, size)
    ) * correction
    return stats.select(feature, effect.alias("effect"))


def _score_holdout_lines(
    examples: DataFrame,
    label_col: str,
    features: Sequence[str],
    output_col: str,
    holdout_start: date,
) -> DataFrame:
    required_cols = dict.fromkeys([*LINES.key, label_col, *features])
    examples = materialize(
        examples.where("sale_date IS NOT NULL").select(*required_cols)
    )
    is_train = col("sale_date") < holdout_start
    model = LogOddsModel.fit(examples.where(is_train), label_col, features)
    return model.predict(examples.where(~is_train), output_col).select(
        *LINES.key, label_col, output_col
    )


def predict_plan_probabilities(
    lines: DataFrame, catalog: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict plan probability for eligible holdout sales by category, discount, seller, product."""
    products = catalog.select("product_id", "category", "price")
    tenths_paid = "round(try_divide(10D * sale_amount, double(price) * quantity))"
    examples = join_null_safe(
        lines.where(IS_PLAN_ELIGIBLE_SALE), products, ["product_id"], "left"
    )
    examples = examples.withColumn(
        "tenths_paid", expr(f"greatest(least({tenths_paid}, 11), 0)")
    )
    features = ("category", "tenths_paid", "employee_id", "product_id")
    return _score_holdout_lines(
        examples, "protection_plan_sold", features, "plan_probability", holdout_start
    )


def predict_return_probabilities(
    lines: DataFrame, catalog: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict return probability for holdout lines by category, month, product and seller.

    Amounts, quantities and add-on flags are excluded because they would leak the label.
    """
    categories = catalog.select("product_id", "category")
    examples = join_null_safe(
        lines.where(IS_SALE_OR_RETURN), categories, ["product_id"], "left"
    )
    examples = examples.withColumn("month_of_year", month("sale_date"))
    features = ("category", "month_of_year", "product_id", "employee_id")
    return _score_holdout_lines(
        examples, "is_return", features, "return_probability", holdout_start
    )


def protection_attach_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score eligible holdout sales by plan probability to identify missed opportunities."""
    data = RetailData(spark, input_dir)
    return predict_plan_probabilities(data.measured_lines(), data.catalog())


def return_risk_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score holdout lines by the return risk of their product and seller."""
    data = RetailData(spark, input_dir)
    return predict_return_probabilities(
        data.lines(*LINES.key, "is_return"), data.catalog()
    )
