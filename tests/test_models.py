"""Test the models against exact solutions, or against simple baselines on holdout data."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations
from math import floor, log, log1p, log2
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_matches_sql, collect_row_counts, run_sql
from tillhouse.functions.plain_sql import IS_VALID_MONTH
from tillhouse.models import (
    add_ons,
    categories,
    forecast,
    propensity,
    segments,
    seller_effects,
)
from tillhouse.models.propensity import protection_attach_model, return_risk_model
from tillhouse.plans import plain_sql
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.plain_sql import CLEAN_LINES, LINE_KEY

PLAN_ELIGIBLE_SALES = f"""
    SELECT * FROM ({CLEAN_LINES})
    WHERE protection_eligible = 'YES' AND is_return = 0 AND protection_plan_sold IN (0, 1)"""
SALES_AND_RETURNS = f"SELECT * FROM ({CLEAN_LINES}) WHERE is_return IN (0, 1)"
IS_HOLDOUT_PERIOD = "sale_date >= DATE '2025-01-01'"


@pytest.fixture(params=["medium_input", "messy_input"])
def given(request):
    return request.getfixturevalue(request.param)


def _exact_attach_rates(lines: pd.DataFrame) -> dict[int, float]:
    crosstab = pd.crosstab(lines.employee_id, lines.product_id)
    mean = lines.protection_plan_sold.mean()
    residuals = lines.protection_plan_sold - mean
    counts = crosstab.to_numpy()
    matrix = np.block(
        [[np.diag(counts.sum(1) + 10), counts], [counts.T, np.diag(counts.sum(0) + 10)]]
    )
    sums = [
        residuals.groupby(lines[key]).sum() for key in ("employee_id", "product_id")
    ]
    return dict(
        zip(
            crosstab.index, 100 * (mean + np.linalg.solve(matrix, np.concatenate(sums)))
        )
    )


def test_seller_effects_match_exact_ridge_solution(spark, given):
    result = seller_effects.seller_attach_effects(spark, given)
    counts_sql = f"""
        SELECT employee_id, count(*) AS line_count, sum(protection_plan_sold)::BIGINT AS plans_sold
        FROM ({PLAN_ELIGIBLE_SALES}) WHERE product_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(result.drop("adjusted_attach_rate"), counts_sql, given)
    lines = run_sql(f"{PLAN_ELIGIBLE_SALES} AND product_id IS NOT NULL", given)
    expected = _exact_attach_rates(lines.to_pandas())
    actual = dict(result.select("employee_id", "adjusted_attach_rate").collect())
    assert actual == pytest.approx(expected, rel=1e-3)


def test_seller_effects_converge_with_sparse_product_overlap(spark):
    """Adjacent sellers share one high-volume product, so alternating updates converge slowly."""
    lines = spark.range(60_000).selectExpr(
        "id % 12 div 2 AS employee_id",
        "(id % 12 + 1) div 2 AS product_id",
        "int(pmod(hash(id), 14) < id % 12) AS protection_plan_sold",
        "'YES' AS protection_eligible",
        "0 AS is_return",
    )
    result = seller_effects.compute_adjusted_attach_rates(lines)
    actual = result.select("employee_id", "adjusted_attach_rate")
    assert dict(actual.collect()) == pytest.approx(
        _exact_attach_rates(lines.toPandas()), rel=1e-3
    )


def _log_loss(labels: pd.Series, probabilities: pd.Series) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(
    ("job", "examples", "label", "rival_feature", "rival_prior"),
    [
        (
            protection_attach_model,
            PLAN_ELIGIBLE_SALES,
            "protection_plan_sold",
            "employee_id",
            20,
        ),
        (return_risk_model, SALES_AND_RETURNS, "is_return", "product_id", 100),
    ],
    ids=["plans", "returns"],
)
def test_propensity_models_outperform_smoothed_rate_baseline(
    spark, given, job, examples, label, rival_feature, rival_prior
):
    result = job(spark, given)
    *input_columns, probability_column = result.columns
    holdout_sql = (
        f"SELECT {LINE_KEY}, {label} FROM ({examples}) WHERE {IS_HOLDOUT_PERIOD}"
    )
    assert_matches_sql(result.select(*input_columns), holdout_sql, given)

    training = run_sql(f"{examples} AND NOT {IS_HOLDOUT_PERIOD}", given).to_pandas()
    global_rate = training[label].mean()
    groups = training[label].groupby(training[rival_feature].fillna(-1))
    rates = (groups.sum() + rival_prior * global_rate) / (groups.size() + rival_prior)
    scored = result.toPandas()
    baseline = scored[rival_feature].fillna(-1).map(rates).fillna(global_rate)
    assert scored[probability_column].between(0, 1, inclusive="neither").all()
    assert _log_loss(scored[label], scored[probability_column]) < _log_loss(
        scored[label], baseline
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, small_input):
    data = RetailData(spark, small_input)
    flipped_label = expr(
        f"if({IS_HOLDOUT_PERIOD}, 1 - protection_plan_sold, protection_plan_sold)"
    )
    original_scores, flipped_scores = (
        propensity.predict_plan_probabilities(lines, data.catalog()).selectExpr(
            *LINE_KEY.split(", "), "round(plan_probability, 6)"
        )
        for lines in (
            data.lines(),
            data.lines().withColumn("protection_plan_sold", flipped_label),
        )
    )
    assert collect_row_counts(original_scores) == collect_row_counts(flipped_scores)


@pytest.mark.parametrize(
    ("size", "label"), [(0, "0"), (9999, "0"), (9999, "1"), (99_999, "id % 2")]
)
def test_probabilities_do_not_saturate_with_degenerate_training_data(
    spark, size, label
):
    examples = spark.range(size).selectExpr(
        f"{label} AS label", "id % 2 AS one", "id % 2 AS other"
    )
    model = propensity.LogOddsModel.fit(examples, "label", ["one", "other"])
    holdout = spark.range(4).selectExpr("nullif(id, 3) AS one", "id AS other")
    assert all(0 < row.chance < 1 for row in model.predict(holdout, "chance").collect())


def _assert_good_segments(result: pd.DataFrame) -> None:
    features = result[list(segments.FEATURES)].astype(float)
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    above_median = (features > features.median()).to_numpy()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert compute_inertia(result.segment) <= compute_inertia(
        2 * above_median[:, 0] + above_median[:, 1]
    )


def test_segments_converge_and_outperform_median_split(spark, given):
    result = segments.employee_segments(spark, given)
    eligible_sql = f"""
        SELECT employee_id, {", ".join(segments.FEATURES)} FROM ({plain_sql.EMPLOYEE_SCORECARDS})
        WHERE months_recorded >= 3 AND {" + ".join(segments.FEATURES)} IS NOT NULL"""
    assert_matches_sql(result.drop("segment"), eligible_sql, given)
    _assert_good_segments(result.toPandas())


def test_no_segment_is_empty_when_median_split_is_degenerate(spark):
    values = ("0.10", "7.00", "id * id", "id % 3")
    features = (f"{value} AS {name}" for value, name in zip(values, segments.FEATURES))
    stats = spark.range(25).selectExpr(
        "id AS employee_id", "3 AS months_recorded", *features
    )
    _assert_good_segments(segments.cluster_employees(stats).toPandas())
    assert segments.cluster_employees(stats.limit(1)).first().segment == 0


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    features = (f"id * id AS {name}" for name in segments.FEATURES)
    stats = spark.range(25).selectExpr(
        "id AS employee_id", "3 AS months_recorded", *features
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        segments.cluster_employees(stats)


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_input):
    result = forecast.department_sales_forecast(spark, medium_input)
    actuals_sql = f"""
        WITH sales AS (SELECT * FROM ({plain_sql.DEPARTMENT_MONTHS}) WHERE {IS_VALID_MONTH})
        SELECT department, 2025 AS year, month_num, actual.department_total_sales AS actual_sales,
            before.department_total_sales AS last_year_sales
        FROM (FROM sales WHERE year = 2024 AND department IS NOT NULL) before
        LEFT JOIN (FROM sales WHERE year = 2025) actual USING (department, month_num)
        QUALIFY count(*) OVER (PARTITION BY department) = 12 AND month_num <= 6"""
    assert_matches_sql(result.drop("forecast_sales"), actuals_sql, medium_input)
    error_exprs = (
        f"sum(abs({column} - actual_sales))"
        for column in ("forecast_sales", "last_year_sales")
    )
    model_error, baseline_error = result.selectExpr(*error_exprs).first()
    assert model_error < baseline_error


def test_forecast_ignores_future_data_and_departments_with_missing_months(spark):
    rows = [
        (name, 2024, month, 100) for name in ("steady", None) for month in range(14)
    ]
    rows += [("gap", 2024, month, 100) for month in range(2, 14)] + [
        ("steady", 2025, 1, 10**9)
    ]
    schema = "department string, year int, month_num int, department_total_sales long"
    result = forecast.forecast_sales(spark.createDataFrame(rows, schema))
    actual = result.selectExpr("department", "round(forecast_sales, 6)")
    assert collect_row_counts(actual) == Counter({("steady", 100): 6})


def test_missing_categories_are_imputed_from_known_labels(spark, medium_input):
    result = categories.product_category_fill(spark, medium_input)
    products_sql = (
        f"SELECT product_name, product_id, category FROM ({plain_sql.CLEAN_PRODUCTS})"
    )
    assert_matches_sql(result.select(result.columns[:3]), products_sql, medium_input)
    rows = result.collect()
    labeled = [row for row in rows if row.category]
    assert np.mean([row.predicted_category == row.category for row in labeled]) > 0.85
    assert {row.predicted_category for row in rows} <= {row.category for row in labeled}
    assert all(
        row.filled_category == (row.category or row.predicted_category) for row in rows
    )


def test_category_prediction_is_leave_one_out(spark):
    class_sizes = {"TV": 12, "OVEN": 9}
    labeled = [
        (f"{label} {n}", label)
        for label in class_sizes
        for n in range(class_sizes[label])
    ]
    edge_cases = [("OVEN X", "MISFILED"), ("OVEN Y", ""), ("", None)]
    products = spark.createDataFrame(
        labeled + edge_cases, "product_name string, category string"
    )
    products = products.selectExpr(
        "*", "1L AS product_id", "string(NULL) AS brand", "-1 AS price"
    )
    filled = categories.fill_categories(products)
    predictions = dict(filled.select("product_name", "predicted_category").collect())
    assert [predictions[name] for name, _ in edge_cases] == ["OVEN", "OVEN", "TV"]
    small_sample = categories.fill_categories(products.where("category = 'TV'"))
    assert collect_row_counts(
        small_sample, "predicted_category", "filled_category"
    ) == Counter({(None, "TV"): 12})


def _predict_categories(spark, catalog: list[tuple]) -> list[str]:
    schema = (
        "product_id long, product_name string, category string, brand string, price int"
    )
    products = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(catalog)], schema
    )
    filled = categories.fill_categories(products).orderBy("product_id")
    return [row.predicted_category for row in filled.collect()]


def test_minority_category_is_predicted_from_shared_features(spark):
    words = ["SMART SLIM", "BLACK STEEL", "PRO MAX"]
    catalog = [
        (f"{words[n % 3]} {n}", ("TV", "OVEN")[n % 2], "ACME", 50) for n in range(200)
    ]
    catalog += [(f"LUXURY{n}", f"KIND {n % 12}", None, 5000) for n in range(60)]
    catalog += [(f"GRAND{n}", "PIANO", None, 5000) for n in range(6)]
    catalog += [(f"{' '.join(words)} W{n}", "WATCH", "ACME", 50) for n in range(5)]
    catalog += [(" ".join(words), None, "ACME", 50), ("UNHEARD", None, None, 5000)]
    assert _predict_categories(spark, catalog)[-7:] == ["WATCH"] * 6 + ["PIANO"]


def test_predicted_category_matches_brute_force_argmax(spark):
    rng, catalog, features = Random(1), [], []
    labels = [None, "", *(f"KIND {n}" for n in range(40))]
    for label in rng.choices(labels, range(len(labels), 0, -1), k=300):
        words = [f"W{rng.randrange(25)}" for _ in range(rng.randrange(4))]
        brand = rng.choice([None, "A", "B"])
        price = rng.choice([None, 0, 3, 40, 900])
        catalog.append((" ".join(words) or None, label, brand, price))
        features.append({*words, brand, floor(log2(price)) if price else None} - {None})

    def predict_brute_force(product_id: int) -> str:
        training = [
            (row[1], features[n])
            for n, row in enumerate(catalog)
            if row[1] and n != product_id
        ]
        counts = Counter(
            (label, feature)
            for label, feature_set in training
            for feature in feature_set
        )
        scores = {}
        for label, size in Counter(label for label, _ in training).items():
            weight = len(training) / size / categories.PRIOR_PRODUCTS
            feature_score = sum(
                log1p(counts[label, feature] * weight)
                for feature in features[product_id]
            )
            scores[label] = round(log(size) + feature_score, 9)
        return max(sorted(scores), key=scores.get)

    assert _predict_categories(spark, catalog) == [
        predict_brute_force(n) for n in range(len(catalog))
    ]


def _split_baskets(input_dir: str) -> tuple[list[list[int]], list[list[int]]]:
    """Split baskets of product IDs into training and holdout sets by sale date."""
    query = f"""
        SELECT sale_date, list(product_id) AS items FROM ({CLEAN_LINES})
        WHERE is_return = 0 AND record_id IS NOT NULL AND product_id IS NOT NULL
            AND sale_date IS NOT NULL
        GROUP BY record_id, employee_id, sale_date"""
    training, holdout = [], []
    for basket in run_sql(query, input_dir).to_pylist():
        (training if basket["sale_date"] < date(2025, 1, 1) else holdout).append(
            basket["items"]
        )
    return training, holdout


def test_each_product_gets_five_distinct_recommendations(spark, given):
    known_products = {item for basket in _split_baskets(given)[0] for item in basket}
    suggestions = defaultdict(list)
    result = add_ons.add_on_recommendations(spark, given)
    for product, rank, suggestion in sorted(result.collect()):
        suggestions[product].append(suggestion)
        assert rank == len(suggestions[product]) <= 5
    assert set(suggestions) == known_products
    assert all(
        len(set(items) & known_products - {product}) == 5
        for product, items in suggestions.items()
    )


def test_add_ons_outperform_popularity_baseline(spark, medium_input):
    training, holdout = _split_baskets(medium_input)
    popularity = Counter(item for basket in training for item in basket)
    top_items = sorted(popularity, key=lambda item: (-popularity[item], item))[:6]
    baseline = {
        (item, add_on)
        for item in popularity
        for add_on in [x for x in top_items if x != item][:5]
    }
    result = add_ons.add_on_recommendations(spark, medium_input)
    recommended = collect_row_counts(result, "product_id", "suggested_product_id")
    pairs = [pair for basket in holdout for pair in permutations(basket, 2)]
    assert sum(pair in recommended for pair in pairs) > 1.5 * sum(
        pair in baseline for pair in pairs
    )
