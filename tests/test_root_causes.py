from collections import defaultdict
from itertools import product

import pytest

from tests.support import employee, run_sql, stages_run, make_pos_line, write_input
from tillhouse.functions.plain_sql import MONTH_INDEX, IS_VALID_MONTH
from tillhouse.plans.plain_sql import CLEAN_LINES
from tillhouse.reports.root_causes import (
    DIMENSIONS,
    find_attach_drop_causes,
    attach_drop_root_causes,
    next_quarter_attach_drops,
)


def test_injected_causes_are_found_and_explain_entire_drop(spark, tmp_path):
    """The attach rate is 50%, but falls to zero in January for one store's TVs and one seller."""
    sellers = list(
        enumerate(product(["North", "South", None], ["Audio", "Video"], "ab"))
    )
    products = list(enumerate(product(["TV", "Oven", None], ["Acme", "Other"])))
    lines = []
    for (year, month), (seller, (store, *_)), (item, (category, _)), plan in product(
        [(2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 13)],
        sellers,
        products,
        [0, 1] * 4,
    ):
        has_drop = month == 1 and ((store, category) == ("South", "TV") or seller == 1)
        fields = {
            "year": year,
            "month_num": month,
            "protection_plan_sold": 0 if has_drop else plan,
        }
        dimensions = {"employee_id": seller, "product_id": item, "store": store}
        lines.append(make_pos_line(len(lines), **dimensions, **fields))
    employees = [
        employee(seller, department=department)
        for seller, (_, department, _) in sellers
    ]
    catalog = [
        {
            "product_id": str(item),
            "product_name": str(item),
            "category": category,
            "brand": brand,
        }
        for item, (category, brand) in products
    ]
    input_dir = write_input(
        tmp_path,
        raw_pos_transactions=lines,
        raw_employees=employees,
        raw_products=catalog,
    )

    *causes, residual = (
        attach_drop_root_causes(spark, input_dir).orderBy("place").collect()
    )
    assert list(map(_get_non_null_dimensions, causes)) == [
        {"store": "SOUTH", "category": "TV"},
        {"employee_id": 1},
    ]
    for cause in causes:
        assert (cause.month_num, cause.prev_attach_rate, cause.attach_rate) == (
            1,
            50,
            0,
        )
        assert cause.finding == "cause"
    assert sum(row.explained_points for row in causes) == pytest.approx(
        causes[0].drop_points
    )
    assert (
        residual.finding,
        residual.attach_rate,
        _get_non_null_dimensions(residual),
    ) == ("chance", 50, {})


def _get_non_null_dimensions(row) -> dict:
    return {name: row[name] for name in DIMENSIONS if row[name] is not None}


@pytest.fixture(scope="module")
def noisy_year(spark):
    """Return findings by month for 15 stores with 4 sellers each and a 30% attach probability.

    In March, six stores sell no plans. In May, the rate for one brand's TVs in one store's
    department drops from 100% to zero. In July, the baseline probability drops across all stores.
    """
    segment = "store = 'S9' AND employee_id % 2 = 0 AND product_id = 0"
    attach_percent = f"""CASE WHEN month_num = 3 AND employee_id < 24 THEN 0
        WHEN {segment} THEN if(month_num = 5, 0, 100) WHEN month_num = 7 THEN 26 ELSE 30 END"""
    lines = spark.range(12 * 24_000).selectExpr(
        "2025 AS year",
        "int(id div 24000) + 1 AS month_num",
        "id % 60 AS employee_id",
        "concat('S', employee_id div 4) AS store",
        "id div 60 % 4 AS product_id",
        f"int(pmod(xxhash64(id), 100) < {attach_percent}) AS protection_plan_sold",
        "'YES' AS protection_eligible",
        "0 AS is_return",
    )
    attrs = (f"'any' AS {name}" for name in ("first_name", "last_name", "hire_date"))
    employees = spark.range(60).selectExpr(
        "id AS employee_id", "string(id % 2) AS department", *attrs
    )
    catalog = spark.range(4).selectExpr(
        "id AS product_id",
        "if(id < 2, 'TV', 'OVEN') AS category",
        "string(id % 2) AS brand",
    )
    findings_by_month = defaultdict(list)
    for row in (
        find_attach_drop_causes(lines, employees, catalog).orderBy("place").collect()
    ):
        findings_by_month[row.month_num].append(row)
    return findings_by_month


def test_reports_all_six_stores_with_attach_drop(noisy_year):
    *causes, residual = noisy_year[3]
    assert sorted(map(_get_non_null_dimensions, causes), key=str) == [
        {"store": f"S{n}"} for n in range(6)
    ]
    assert residual.finding == "chance" and abs(residual.explained_points) < 1
    assert sum(row.eligible_lines for row in noisy_year[3]) == 24_000


def test_finds_cause_spanning_four_dimensions(noisy_year):
    segment = {"store": "S9", "department": "0", "category": "TV", "brand": "0"}
    assert list(map(_get_non_null_dimensions, noisy_year[5])) == [segment, {}]


def test_reports_no_cause_for_noise_or_widespread_decline(noisy_year):
    findings = {
        month: [row.finding for row in rows] for month, rows in noisy_year.items()
    }
    assert findings[7] == ["widespread"]
    baseline_findings = [findings[month] for month in findings.keys() - {3, 5, 7}]
    assert baseline_findings and all(
        labels == ["chance"] for labels in baseline_findings
    )


def test_explains_exactly_the_months_with_attach_drop(spark, messy_input):
    drops_sql = f"""
        WITH rates AS (
            SELECT year, month_num, {MONTH_INDEX} AS month_no,
                100 * avg(protection_plan_sold) AS rate
            FROM ({CLEAN_LINES})
            WHERE {IS_VALID_MONTH} AND protection_eligible = 'YES' AND is_return = 0
                AND protection_plan_sold IN (0, 1)
            GROUP BY ALL
        )
        SELECT this.year, this.month_num, before.rate - this.rate AS points
        FROM rates this JOIN rates before ON before.month_no = this.month_no - 1 WHERE points > 0"""
    expected = run_sql(drops_sql, messy_input).to_pylist()
    actual = attach_drop_root_causes(spark, messy_input).collect()
    assert expected
    assert {
        (row.year, row.month_num): row.drop_points for row in actual
    } == pytest.approx(
        {(row["year"], row["month_num"]): row["points"] for row in expected}
    )


def _make_one_sale_per_seller(
    month: int, num_sellers: int, num_plans: int
) -> list[dict]:
    date_fields = {"month_num": month, "sale_date": f"2025-{month:02}-01"}
    return [
        make_pos_line(
            seller,
            employee_id=seller,
            protection_plan_sold=int(seller < num_plans),
            **date_fields,
        )
        for seller in range(num_sellers)
    ]


def test_searches_only_months_in_export(spark, tmp_path):
    history = [
        *_make_one_sale_per_seller(4, 2000, 1000),
        *_make_one_sale_per_seller(5, 2000, 990),
    ]
    input_dir = write_input(
        tmp_path,
        raw_pos_transactions=[*history, *_make_one_sale_per_seller(6, 10, 5)],
        raw_pos_next_quarter=_make_one_sale_per_seller(7, 10, 4),
    )
    with stages_run(spark) as stages:
        (july,) = next_quarter_attach_drops(spark, input_dir).collect()
    assert (july.month_num, july.prev_attach_rate, july.attach_rate) == (7, 50, 40)
    assert (
        len(history)
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < 3 * len(history)
    )


def test_expanded_cell_slices_are_not_shuffled(spark, tmp_path):
    lines = [
        *_make_one_sale_per_seller(4, 2000, 1000),
        *_make_one_sale_per_seller(5, 2000, 990),
    ]
    input_dir = write_input(tmp_path, raw_pos_transactions=lines)
    with stages_run(spark) as stages:
        (may,) = attach_drop_root_causes(spark, input_dir).collect()
    assert (may.finding, may.drop_points) == ("chance", pytest.approx(0.5))
    assert max(stage.shuffleWriteRecords() for stage in stages) == len(lines)


def test_additional_passes_do_not_shuffle_or_write_cells(spark):
    """Each of 4,000 sellers in 20 stores has one sale a month, and half of them sell a plan."""
    attrs = (
        f"'any' AS {name}"
        for name in ("department", "first_name", "last_name", "hire_date")
    )
    employees = spark.range(1).selectExpr("id AS employee_id", *attrs)
    catalog = spark.range(1).selectExpr(
        "id AS product_id", "'TV' AS category", "'ACME' AS brand"
    )

    def run_search(drop_condition: str) -> tuple[list[dict], int]:
        lines = spark.range(8000).selectExpr(
            "2025 AS year",
            "int(id div 4000) + 1 AS month_num",
            "id % 4000 AS employee_id",
            "concat('S', employee_id div 200) AS store",
            "0L AS product_id",
            f"int(id % 2 = 0 AND NOT (month_num = 2 AND {drop_condition})) AS protection_plan_sold",
            "'YES' AS protection_eligible",
            "0 AS is_return",
        )
        with stages_run(spark) as stages:
            findings = (
                find_attach_drop_causes(lines, employees, catalog)
                .orderBy("place")
                .collect()
            )
        large_writes = sum(
            stage.shuffleWriteRecords() + stage.outputRecords() > 3000
            for stage in stages
        )
        return list(map(_get_non_null_dimensions, findings)), large_writes

    without_cause, one_pass_writes = run_search("employee_id = 0")
    with_cause, two_pass_writes = run_search("store = 'S3'")
    assert (without_cause, with_cause) == ([{}], [{"store": "S3"}, {}])
    assert two_pass_writes == one_pass_writes
