"""Small test cases with hand-calculated results, independent of the reference SQL."""

from collections import Counter

import pytest

from tests.support import (
    employee,
    make_feed_message,
    collect_row_counts,
    make_pos_line,
    write_input,
)
from tillhouse.jobs import find_jobs
from tillhouse.plans import views

JOBS = find_jobs()


def _assert_rows_equal(result, expected: str) -> None:
    """Assert that `result` matches `expected`: one comma-separated row per line, `-` for null."""
    rows = [
        tuple(map(str.strip, line.split(","))) for line in expected.strip().splitlines()
    ]
    string_df = result.selectExpr(
        *(f"coalesce(string({name}), '-')" for name in result.columns)
    )
    assert collect_row_counts(string_df) == Counter(rows)


def _make_product(product_id, name, price="30", eligible="yes") -> dict:
    values = {"brand": "Acme", "price": price, "protection_eligible": eligible}
    return {"product_id": str(product_id), "product_name": name, **values}


@pytest.fixture(scope="module")
def one_month(tmp_path_factory):
    """Write one month of input data.

    Employee IDs 1 and 2 are valid, 3 is shared by two people, 4 is dropped during cleaning,
    and 5 is missing from the employee table.
    """
    employees = [
        employee(1),
        employee("01", last_name=" no1"),
        employee(2),
        employee(4),
    ]
    employees += [employee("E4", last_name="No4"), employee(6, last_name="No2")]
    employees += [
        employee(3, last_name=name, department="Mobl") for name in ("Ash", "Birch")
    ]
    catalog = [
        _make_product(50, "Kettle"),
        _make_product(52, "kettle "),
        _make_product(53, "Kettel"),
    ]
    catalog += [
        _make_product(51, "Cable", eligible="no"),
        _make_product(54, "Fan"),
        _make_product("x", "Fan"),
    ]
    cable = {"product_id": 51, "product_name": "Cable", "protection_eligible": "no"}
    lines = [
        make_pos_line(
            1, employee_id=1, sale_amount=100, quantity=2, protection_plan_sold=1
        ),
        make_pos_line(1, employee_id=1, sale_amount=150, quantity=2),
        make_pos_line(
            1, employee_id=1, sale_amount=150, quantity=2, sale_date="01/07/2025"
        ),
        make_pos_line(
            2, employee_id=1, sale_amount=50, membership_sold=1, hours_worked=80
        ),
        make_pos_line(
            3, employee_id=1, sale_amount=-50, is_return=1, hours_worked=None
        ),
        make_pos_line(
            4, employee_id=2, sale_amount=10, hours_worked=0, service_sold=1, **cable
        ),
        make_pos_line(
            5,
            employee_id=3,
            sale_amount=40,
            protection_plan_sold=1,
            sale_date="2025-06-30",
        ),
        make_pos_line(
            6,
            employee_id=4,
            sale_amount=7,
            is_return=1,
            protection_plan_sold=1,
            **cable,
        ),
        make_pos_line(
            7, employee_id=5, product_id=99, quantity=0, service_sold=2, sale_date="?"
        ),
        make_pos_line(
            8,
            employee_id=5,
            product_name="Ketle",
            protection_eligible="n",
            sale_amount=3,
        ),
        make_pos_line(9, employee_id="E1", sale_amount="$5"),
        make_pos_line(10, employee_id=1, sale_amount="(2.50)"),
        make_pos_line(11, employee_id=1, sale_amount="0.004"),
        make_pos_line(2, employee_id="1.0", sale_amount=999),
    ]
    sources = {
        "raw_pos_transactions": lines,
        "raw_employees": employees,
        "raw_products": catalog,
    }
    return write_input(tmp_path_factory.mktemp("month"), **sources)


SINGLE_MONTH_EXPECTED = {
    "gold_product_performance": """
        2025, 7, 50, KETTLE, 140.00, 5, 4, 2, 50.00, 20.00
        2025, 7, 50, KETLE,    3.00, 1, 0, 0,  0.00,  0.00
        2025, 7, 51, CABLE,   17.00, 2, 0, 1,  0.00, 50.00
        2025, 7, 99, KETTLE,  20.00, 0, 1, 0,  0.00,     -""",
    "gold_department_summary": """
        2025, 7, AUDIO,  2, 110.00, 1.50,  16.67, 16.67, 50.00, 16.67
        2025, 7, MOBILE, 1,  80.00, 0.40, 100.00,  0.00,  0.00,  0.00""",
    "gold_store_monthly": "2025, 7, 3, 190.00, 0.77, 58.33, 8.33, 25.00, 8.33",
    "monthly_sales_reconciliation": "2025, 7, 180.00, 190.00, 190.00, 30.00, 40.00",
    "employee_id_collisions": "3, 2, 1, 40.00, 40.00",
    "unknown_employee_sales": """
        4, 1,  7.00, 2025-07-01, 2025-07-01, dropped_in_cleaning
        5, 2, 23.00, 2025-07-01, 2025-07-01, never_listed""",
    "pos_duplicate_conflicts": "1, 1, 2025-07-01, 50, 3, 2, 100.00, 150.00, 100.00, 300.00",
    "pos_rule_violations": "2025, 7, 8, 1, 1, 1, 1, 1, 1",
    "hours_worked_conflicts": """
        1, 2025, 7, 3, 1, 2, 80, 100, conflicting
        2, 2025, 7, 1, 0, 1,  0,   0, not_positive""",
    "pos_catalog_mismatches": """
        50, true,  5, 143.00, 1, 1
        99, false, 1,  20.00, -, -""",
    "product_id_crosswalk": """
        50, KETTLE, 50, kept
        51, CABLE,  51, kept
        52, KETTLE, 50, merged
        53, KETTEL, 53, kept
        54, FAN,     -, lost""",
    "product_name_near_duplicates": "KETTEL, KETTLE, 53, 50, ACME, 2",
    "employee_dedupe_audit": """
        ADA, NO1,   2020-01-15, 2, 1, 0, 1, merged
        ADA, NO2,   2020-01-15, 2, 2, 0, 2, merged
        ADA, ASH,   2020-01-15, 1, 1, 0, 3, single
        ADA, BIRCH, 2020-01-15, 1, 1, 0, 3, single
        ADA, NO4,   2020-01-15, 2, 1, 1, 4, lost""",
    "employee_identity_clusters": "1, 1, 1\n2, 2, 2\n3, 3, 1\n4, 4, 1\n6, 2, 2",
    "department_spelling_map": "Audio, AUDIO, false, 6, 6\nMobl, MOBILE, true, 2, 2",
    "pos_quarantine_replay": "2025, 7, 10, 182.50, 2, 2.50",
}


@pytest.mark.parametrize("name", SINGLE_MONTH_EXPECTED)
def test_single_month_output_matches_expected(spark, one_month, name):
    _assert_rows_equal(JOBS[name](spark, one_month), SINGLE_MONTH_EXPECTED[name])


def test_quarantine_reasons_and_column_profile(spark, one_month):
    rejected = JOBS["pos_rejected_rows"](spark, one_month).select("record_id", "reason")
    reasons = "2, bad_employee_id\n9, bad_employee_id\n10, bad_amount\n11, zero_amount"
    _assert_rows_equal(rejected, reasons)
    profile = JOBS["raw_column_profile"](spark, one_month).where(
        "column_name = 'sale_amount'"
    )
    _assert_rows_equal(
        profile, "raw_pos_transactions, sale_amount, 14, 0, 0, 0, 13, 6, 2"
    )


def test_reconciliation_detects_faulty_view(spark, one_month, monkeypatch):
    faulty_sql = views.STORE_MONTHLY.sql.replace(
        "sum(total_sales)", "sum(DISTINCT total_sales)"
    )
    monkeypatch.setattr(views, "STORE_MONTHLY", views.View("faulty", None, faulty_sql))
    result = JOBS["monthly_sales_reconciliation"](spark, one_month)
    _assert_rows_equal(
        result.select("department_total", "store_total"), "190.00, 150.00"
    )


def test_dimension_change_takes_effect_at_first_midnight_at_or_after_it(
    spark, tmp_path
):
    amounts = {
        "2025-07-01": 10,
        "2025-07-02": 20,
        "2025-07-03": 40,
        "2025-07-04": 80,
        None: 160,
    }
    at_midnight = {"days": 1}
    after_midnight = {"days": 2, "microseconds": 1}
    input_dir = write_input(
        tmp_path,
        raw_pos_transactions=[
            make_pos_line(1, sale_date=day, sale_amount=amounts[day]) for day in amounts
        ],
        raw_employees=[employee(7)],
        raw_products=[_make_product(50, "Kettle", price="10")],
        employee_feed=[
            make_feed_message(1, employee(7, department="Video"), **at_midnight),
            make_feed_message(2, employee(7, department="Toys"), **after_midnight),
        ],
        product_feed=[
            make_feed_message(
                1, _make_product(50, "Kettle", price="45"), **at_midnight
            ),
            make_feed_message(
                2, _make_product(50, "Kettle", price="100"), **after_midnight
            ),
        ],
    )
    expected_by_department = """
        2025, 7, AUDIO, 1, 1,  10.00
        2025, 7, VIDEO, 1, 2,  60.00
        2025, 7, TOYS,  1, 1,  80.00
        2025, 7, -,     1, 1, 160.00"""
    _assert_rows_equal(
        JOBS["department_sales_as_of"](spark, input_dir), expected_by_department
    )
    discounts = JOBS["discount_against_list_price"](spark, input_dir)
    _assert_rows_equal(discounts, "2025, 7, 7, 4, 200.00, 150.00, 25.00")


@pytest.fixture(scope="module")
def one_winter(tmp_path_factory):
    """Write input data for November through March.

    Seller 1 always has higher sales than seller 2, but sells fewer plans except in February.
    """
    plans_by_month = {
        (2024, 11): 2,
        (2024, 12): 1,
        (2025, 1): 2,
        (2025, 2): 4,
        (2025, 3): 1,
    }
    lines = [
        make_pos_line(
            100 * month + number,
            year=year,
            month_num=month,
            employee_id=seller,
            sale_amount=amount,
            protection_plan_sold=int(number < plans_sold),
        )
        for (year, month), first_seller_plans in plans_by_month.items()
        for seller, amount, plans_sold in ((1, 50, first_seller_plans), (2, 25, 3))
        for number in range(4)
    ]
    employees = [employee(1, manager_id="2\r"), employee(2)]
    input_dir = tmp_path_factory.mktemp("winter")
    return write_input(input_dir, raw_pos_transactions=lines, raw_employees=employees)


WINTER_EXPECTED = {
    "coaching_list_by_manager": "1, 2025, 3, 2, 2.00, 25.00, 1",
    "coaching_streaks": """
        1, 2024, 11, 2025, 1, 3, 25.00
        1, 2025,  3, 2025, 3, 1, 25.00""",
    "coaching_outcomes": """
        2024, 11, 1, 1, 0, 1, -25.00
        2024, 12, 1, 1, 1, 1,  25.00
        2025,  1, 1, 1, 1, 0,  50.00
        2025,  3, 1, 0, 0, 0,      -""",
}


@pytest.mark.parametrize("name", WINTER_EXPECTED)
def test_coaching_across_year_boundary(spark, one_winter, name):
    _assert_rows_equal(JOBS[name](spark, one_winter), WINTER_EXPECTED[name])


def test_lift_counts_all_basket_sizes_and_ignores_duplicates_and_null_keys(
    spark, tmp_path
):
    baskets = {
        1: [1, 2, 2],
        2: [1, 2, None],
        3: range(1, 200),
        4: [1],
        5: [999],
        None: [1, 2],
    }
    lines = [
        make_pos_line(record_id, product_id=item)
        for record_id, items in baskets.items()
        for item in items
    ]
    for overrides in (
        {"sale_date": None},
        {"employee_id": None},
        {"is_return": 1},
        {"is_return": None},
    ):
        lines += [make_pos_line(6, product_id=item, **overrides) for item in (1, 2)]
    pairs = JOBS["product_pair_affinity"](
        spark, write_input(tmp_path, raw_pos_transactions=lines)
    )
    assert pairs.collect() == [(1, 2, 3, 4, 3, 3 * 5 / (4 * 3))]
