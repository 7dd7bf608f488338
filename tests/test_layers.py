"""End-to-end tests for the warehouse layers: examples, catalog views, reruns and restarts."""

from collections import Counter
from decimal import Decimal

from tests.support import (
    assert_matches_sql,
    list_data_files,
    employee,
    collect_row_counts,
    stopping,
    make_pos_line,
    write_input,
)
from tillhouse.maintenance import plain_sql as maintenance_sql
from tillhouse.maintenance.merge import pos_merge_feed
from tillhouse.plans import gold, plain_sql, silver, views
from tillhouse.plans.refresh import build_inventory, refresh, warehouse_full_refresh
from tillhouse.reports import plain_sql as report_sql
from tillhouse.reports.products import category_brand_margin
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.warehouse import Warehouse


def test_employee_monthly_computes_expected_metrics(spark, tmp_path):
    lines = [
        make_pos_line(
            1, sale_amount="100.005", protection_plan_sold=1, membership_sold=1
        ),
        make_pos_line(" 01", sale_amount="999", sale_date="01/07/2025"),
        make_pos_line(
            2,
            sale_amount="50",
            protection_eligible="no",
            service_sold=1,
            hours_worked=120,
        ),
        make_pos_line(3, sale_amount="-30", is_return=1),
        make_pos_line(4, sale_amount="0"),
        make_pos_line(5, employee_id=8),
    ]
    input_dir = write_input(
        tmp_path, raw_pos_transactions=lines, raw_employees=[employee(7)]
    )
    (row,) = gold.gold_employee_monthly(spark, input_dir).collect()
    expected_metrics = map(
        Decimal, ["120.01", "1.25", "50.00", "33.33", "33.33", "33.33"]
    )
    assert row == (
        7,
        2025,
        7,
        "ADA",
        "NO7",
        "Full",
        "Seller",
        "AUDIO",
        120,
        *expected_metrics,
    )


def test_unparseable_id_drops_all_records_for_the_person(spark, tmp_path):
    employees = [employee(9, last_name="Kept"), employee(3, last_name=" KEPT")]
    employees += [employee(5, last_name="Lost"), employee("E5", last_name="Lost")]
    cleaned = silver.silver_employees(
        spark, write_input(tmp_path, raw_employees=employees)
    )
    assert collect_row_counts(cleaned, "employee_id", "last_name") == Counter(
        [(3, "KEPT")]
    )


def test_percent_ranks_are_rounded_before_applying_coaching_threshold(spark):
    """Of 201 sellers, the one above 139 others has percent rank 0.695. Values span many buckets."""
    monthly = spark.range(201).selectExpr(
        "2025 AS year",
        "7 AS month_num",
        "id AS employee_id",
        *(f"'any' AS {name}" for name in views.PROFILE_COLUMNS),
        *(f"1.00 AS {name}" for name in views.METRICS if name != "sales_per_hour"),
        "(id - 50) * 333.33 AS sales_per_hour",
    )
    targets = views.COACHING_TARGETS.over(monthly=monthly)
    assert sorted(row.employee_id for row in targets.collect()) == list(range(139, 201))


def test_trend_window_spans_all_people_sharing_an_employee_id(spark):
    months = [(None, 5)] * 2 + [(2024, 12)] * 5 + [(2025, None)] + [(2025, 3)] * 3
    monthly = spark.createDataFrame(
        [(*month, step) for step, month in enumerate(months)],
        "year int, month_num int, step int",
    ).selectExpr(
        "year",
        "month_num",
        "7 AS employee_id",
        *(f"char(65 + step) AS {name}" for name in views.PROFILE_COLUMNS),
        *(f"step AS {name}" for name in ("hours_worked", *views.METRICS)),
    )
    sales_columns = ("total_sales", "prev_total_sales")
    trend = collect_row_counts(
        views.EMPLOYEE_TREND.over(monthly=monthly), *sales_columns
    )
    assert trend == Counter(zip(range(11), [None, *range(10)]))
    assert collect_row_counts(
        views.EMPLOYEE_SCORECARD.over(monthly=monthly), *sales_columns
    ) == Counter([(10, 9)])


def test_scorecard_uses_latest_revenue_with_nulls_and_duplicates(spark):
    rows = [(1, None, 12, "Z", 1), (1, 2024, None, "Z", 2), (1, 2024, 1, None, 3)]
    rows += [(2, 2025, 1, None, 6), (2, 2025, 1, "", 5), *[(2, 2025, 1, "A", 4)] * 2]
    rows += [(3, 2025, 1, "A", 7), (3, 2025, 2, "A", None), (None, None, None, None, 8)]
    monthly = spark.createDataFrame(
        rows, "employee_id long, year int, month_num int, name string, amount int"
    ).selectExpr(
        "* EXCEPT (name, amount)",
        *(f"name AS {name}" for name in views.PROFILE_COLUMNS),
        *(f"amount AS {name}" for name in ("hours_worked", *views.METRICS)),
    )
    scorecard = views.EMPLOYEE_SCORECARD.over(monthly=monthly)
    expected = Counter([(1, 3), (2, 4), (3, None), (None, 8)])
    for metric in ("total_sales", "sales_per_hour"):
        assert collect_row_counts(scorecard, "employee_id", metric) == expected


def test_gold_views_reflect_silver_table_updates(spark, messy_input, warehouse_dir):
    gold.gold_layer_publish(spark, messy_input, warehouse_dir)
    view_query = "SELECT * FROM gold.vw_employee_monthly"
    assert_matches_sql(spark.sql(view_query), plain_sql.EMPLOYEE_MONTHS, messy_input)
    pos_merge_feed(spark, messy_input, warehouse_dir)
    assert_matches_sql(
        spark.sql(view_query), maintenance_sql.MERGED_EMPLOYEE_MONTHS, messy_input
    )


def test_full_refresh_overwrites_existing_data(
    spark, messy_input, small_input, warehouse_dir
):
    warehouse_full_refresh(spark, messy_input, warehouse_dir)
    store_monthly = warehouse_full_refresh(spark, small_input, warehouse_dir)
    assert_matches_sql(store_monthly, plain_sql.STORE_MONTHS_FROM_CSV, small_input)

    margins = category_brand_margin(spark, warehouse_dir)
    assert all("/silver/" in path for path in margins.inputFiles())
    assert_matches_sql(
        margins, plain_sql.over_csv_files(report_sql.MARGINS), small_input
    )


def test_restarted_refresh_skips_completed_steps(spark, messy_input, warehouse_dir):
    refresh(baseline := Warehouse(spark), messy_input)
    expected_inventory = collect_row_counts(build_inventory(baseline))

    # The bronze layer makes 12 metadata writes, and 3 more mark the silver loads as in progress.
    with stopping(HadoopPath, "write_json", on_call=18):
        warehouse_full_refresh(spark, messy_input, warehouse_dir, run_id="nightly")
    bronze_files = list_data_files(f"{warehouse_dir}/bronze")
    warehouse_full_refresh(spark, messy_input, warehouse_dir, run_id="nightly")

    assert (
        collect_row_counts(build_inventory(Warehouse(spark, warehouse_dir)))
        == expected_inventory
    )
    assert list_data_files(f"{warehouse_dir}/bronze") == bronze_files
