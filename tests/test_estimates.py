"""Test that sketch-based estimates stay within their documented error bounds."""

import pytest

from tests.support import run_sql
from tillhouse.functions.plain_sql import IS_VALID_MONTH
from tillhouse.plans.plain_sql import CLEAN_LINES, EMPLOYEE_MONTHS, ONE_PRODUCT_PER_ID
from tillhouse.reports import estimates


@pytest.fixture(params=["medium_input", "messy_input"])
def given(request):
    return request.getfixturevalue(request.param)


def _pair_with_exact_rows(result_df, query, input_dir, *key_cols):
    exact_by_key = {
        tuple(row[name] for name in key_cols): row
        for row in run_sql(query, input_dir).to_pylist()
    }
    approx_rows = result_df.collect()
    assert len(approx_rows) == len(exact_by_key) > 0
    return [
        (row, exact_by_key.pop(tuple(row[name] for name in key_cols)))
        for row in approx_rows
    ]


def _assert_quantile(estimate, values, quantile, slack):
    values = [value for value in values if value is not None]
    assert estimate in values if values else estimate is None
    assert sum(value < estimate for value in values) <= (quantile + slack) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - slack) * len(
        values
    )


def test_distinct_counts(spark, given):
    query = f"""
        SELECT year, month_num, count(*) AS line_count, count(DISTINCT record_id) AS receipts,
            count(DISTINCT employee_id) AS sellers, count(DISTINCT product_id) AS products
        FROM ({CLEAN_LINES}) WHERE {IS_VALID_MONTH} GROUP BY year, ROLLUP (month_num)"""
    result_df = estimates.approx_monthly_distincts(spark, given)
    for approx, exact in _pair_with_exact_rows(
        result_df, query, given, "year", "month_num"
    ):
        assert approx.line_count == exact["line_count"]
        for name in ("receipts", "sellers", "products"):
            assert approx[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def test_amount_quantiles(spark, given):
    query = f"""
        SELECT year, month_num, category, list(sale_amount) AS amounts
        FROM ({CLEAN_LINES}) LEFT JOIN ({ONE_PRODUCT_PER_ID}) USING (product_id)
        WHERE is_return = 0 GROUP BY ALL"""
    result_df = estimates.approx_sale_amount_quantiles(spark, given)
    for approx, exact in _pair_with_exact_rows(
        result_df, query, given, "year", "month_num", "category"
    ):
        assert approx.line_count == len(exact["amounts"])
        for estimate, quantile in (
            (approx.p50, 0.5),
            (approx.p90, 0.9),
            (approx.p99, 0.99),
        ):
            _assert_quantile(estimate, exact["amounts"], quantile, slack=0.005)


def test_coaching_cutoffs(spark, given):
    query = f"""
        SELECT year, month_num, count(sales_per_hour) AS rated, list(sales_per_hour) AS sales,
            list(protection_attach_rate) AS rates
        FROM ({EMPLOYEE_MONTHS}) GROUP BY ALL"""
    result_df = estimates.approx_coaching_cutoffs(spark, given)
    for approx, exact in _pair_with_exact_rows(
        result_df, query, given, "year", "month_num"
    ):
        assert (approx.row_count, approx.rated_count) == (
            len(exact["rates"]),
            exact["rated"],
        )
        _assert_quantile(approx.sales_per_hour_cutoff, exact["sales"], 0.7, slack=0.01)
        _assert_quantile(
            approx.protection_attach_cutoff, exact["rates"], 0.3, slack=0.01
        )


def test_frequent_products(spark, given):
    query = f"""
        SELECT year, product_id, count(*), (sum(count(*)) OVER (PARTITION BY year))::BIGINT
        FROM ({CLEAN_LINES}) WHERE is_return = 0 AND year + product_id IS NOT NULL
        GROUP BY year, product_id"""
    result = estimates.approx_frequent_products(spark, given).collect()
    approx_by_key = {(row.year, row.product_id): row for row in result}
    for year, product_id, line_count, year_lines in map(
        dict.values, run_sql(query, given).to_pylist()
    ):
        if row := approx_by_key.pop((year, product_id), None):
            assert row.year_lines == year_lines and line_count >= 0.004 * year_lines
            assert abs(row.estimated_lines - line_count) <= 0.001 * year_lines
        else:
            assert line_count < 0.005 * year_lines
    assert result and not approx_by_key


def test_sketches_stay_accurate_at_high_cardinality(spark):
    """Of a million lines, one product has 0.5%, another just under 0.4%, and the rest one each."""
    lines_df = spark.range(1_000_000, numPartitions=7).selectExpr(
        "2025 AS year",
        "int(id % 2 + 1) AS month_num",
        "0 AS is_return",
        "id div 2 AS record_id",
        "id % 5 AS employee_id",
        "if(id % 200 = 0, -1, if(id % 250 = 1 AND id > 1, -2, id)) AS product_id",
    )
    (frequent,) = estimates.estimate_frequent_products(lines_df).collect()
    assert frequent.product_id == -1 and frequent.estimated_lines == pytest.approx(
        5000, abs=400
    )
    receipt_counts = [
        row.receipts for row in estimates.estimate_distinct_counts(lines_df).collect()
    ]
    assert receipt_counts == pytest.approx([500_000] * 3, rel=0.03)
