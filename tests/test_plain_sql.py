"""Test every job with an exact result against its reference SQL, on realistic and messy input."""

import re

import pytest

from tests.support import assert_matches_sql, get_executed_plan
from tillhouse.jobs import find_jobs
from tillhouse.maintenance import plain_sql as maintenance_sql
from tillhouse.plans import plain_sql as layer_sql
from tillhouse.quality import plain_sql as quality_sql
from tillhouse.reports import plain_sql as report_sql
from tillhouse.streaming import plain_sql as stream_sql

JOBS = find_jobs()
REFERENCE_SQL = {
    "bronze_employees": layer_sql.LOADED_EMPLOYEES,
    "bronze_layer_load": layer_sql.CSV_LINE_AUDIT,
    "bronze_pos_transactions": layer_sql.LOADED_LINES,
    "bronze_products": layer_sql.LOADED_PRODUCTS,
    "bronze_products_quoted": layer_sql.LOADED_QUOTED_PRODUCTS,
    "bronze_rejected_lines": layer_sql.REJECTED_CSV_LINES,
    "gold_coaching_targets": layer_sql.COACHING_TARGETS,
    "gold_department_summary": layer_sql.DEPARTMENT_MONTHS,
    "gold_employee_monthly": layer_sql.EMPLOYEE_MONTHS,
    "gold_employee_scorecard": layer_sql.EMPLOYEE_SCORECARDS,
    "gold_employee_trend": layer_sql.EMPLOYEE_TRENDS,
    "gold_layer_publish": layer_sql.VIEW_SIZES,
    "gold_product_performance": layer_sql.PRODUCT_MONTHS,
    "gold_store_monthly": layer_sql.STORE_MONTHS,
    "silver_employees": layer_sql.CLEAN_EMPLOYEES,
    "silver_layer_rebuild": layer_sql.RAW_ROW_AUDIT,
    "silver_pos_transactions": layer_sql.CLEAN_LINES,
    "silver_products": layer_sql.CLEAN_PRODUCTS,
    "warehouse_full_refresh": layer_sql.STORE_MONTHS_FROM_CSV,
    "warehouse_gated_publish": layer_sql.DELIVERY_VALIDATION_RESULTS,
    "warehouses_side_by_side": layer_sql.INVENTORY_COMPARISON,
    "pos_quarantine_replay": maintenance_sql.RECOVERED_MONTHS,
    "warehouse_incremental_update": maintenance_sql.RESTATED_DEPARTMENT_MONTHS,
    "employee_assignment_history": maintenance_sql.ASSIGNMENT_PERIODS,
    "employee_monthly_incremental": maintenance_sql.MERGED_EMPLOYEE_MONTHS,
    "employees_upsert": maintenance_sql.MERGED_EMPLOYEES,
    "pos_backfill_months": maintenance_sql.BACKFILLED_MONTHS,
    "pos_merge_feed": maintenance_sql.MERGED_LINES,
    "products_upsert": maintenance_sql.MERGED_PRODUCTS,
    "department_repair_suggestions": quality_sql.LIKELY_MISSPELLINGS,
    "department_spelling_map": quality_sql.DEPARTMENT_SPELLINGS,
    "employee_dedupe_audit": quality_sql.PERSON_OUTCOMES,
    "employee_id_collisions": quality_sql.SHARED_EMPLOYEE_IDS,
    "employee_identity_clusters": quality_sql.IDENTITY_CLUSTERS,
    "hours_worked_conflicts": quality_sql.INCONSISTENT_HOURS,
    "monthly_sales_reconciliation": quality_sql.MONTHLY_RECONCILIATION,
    "pos_catalog_mismatches": quality_sql.CATALOG_MISMATCHES,
    "pos_duplicate_conflicts": quality_sql.DUPLICATE_LINES,
    "pos_rejected_rows": quality_sql.INVALID_LINES,
    "pos_rule_violations": quality_sql.RULE_VIOLATIONS,
    "product_id_crosswalk": quality_sql.PRODUCT_ID_CROSSWALK,
    "product_name_near_duplicates": quality_sql.NEAR_DUPLICATE_NAMES,
    "raw_column_profile": quality_sql.COLUMN_PROFILES,
    "unknown_employee_sales": quality_sql.UNKNOWN_SELLERS,
    "unreadable_value_shapes": quality_sql.UNPARSEABLE_PATTERNS,
    "attach_gap_by_employee": report_sql.ATTACH_GAPS,
    "branch_monthly_kpis": report_sql.BRANCH_KPIS,
    "category_brand_margin": report_sql.MARGINS,
    "coaching_list_by_manager": report_sql.CURRENT_COACHING_LIST,
    "coaching_outcomes": report_sql.COACHING_OUTCOMES,
    "coaching_streaks": report_sql.COACHING_STREAKS,
    "department_ranking": report_sql.DEPARTMENT_RANKS,
    "department_sales_as_of": report_sql.DEPARTMENT_SALES_AS_OF,
    "department_sales_by_month": report_sql.DEPARTMENT_YEARS,
    "discount_against_list_price": report_sql.DISCOUNTS,
    "dormant_products": report_sql.IDLE_PRODUCTS,
    "employee_history_stats": report_sql.ALL_TIME_STATS,
    "employee_month_ranks": report_sql.MONTH_RANKS,
    "employee_rolling_quarter": report_sql.ROLLING_QUARTERS,
    "labor_cost_by_department": report_sql.LABOR_COSTS,
    "manager_chains": report_sql.MANAGER_CHAINS,
    "manager_team_sales": report_sql.TEAM_SALES,
    "product_abc_classes": report_sql.ABC_CLASSES,
    "product_pair_affinity": report_sql.PAIR_AFFINITIES,
    "product_return_ranking": report_sql.RETURN_RANKING,
    "return_rate_outliers": report_sql.RETURN_OUTLIERS,
    "sales_rollup": report_sql.SALES_SUBTOTALS,
    "store_sales_trend": report_sql.SALES_TREND,
    "tenure_ramp": report_sql.TENURE_RAMP,
    "top_employees_per_month": report_sql.TOP_SELLERS,
    "top_products_per_category": report_sql.BEST_SELLING_PRODUCTS,
    "stream_bronze_pos_ingest": stream_sql.INGESTED_LINES,
    "stream_daily_store_sales": stream_sql.DAILY_STORE_SALES,
    "stream_employee_monthly": stream_sql.LIVE_EMPLOYEE_MONTHS,
    "stream_feed_quality": stream_sql.HOURLY_FEED_QUALITY,
    "stream_return_alerts": stream_sql.RETURN_ALERTS,
    "stream_silver_pos": stream_sql.LIVE_LINES,
    "stream_store_feed_gaps": stream_sql.STORE_FEED_GAPS,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_messy_input(spark, messy_input, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, messy_input), REFERENCE_SQL[name], messy_input
        )
        > 0
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_with_efficient_plan_on_typical_input(
    spark, small_input, name
):
    result = JOBS[name](spark, small_input)
    assert_matches_sql(result, REFERENCE_SQL[name], small_input)
    plan = get_executed_plan(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
    assert (
        plan.count("RLIKE(record_id") <= 1
    ), "the till lines are cleaned more than once"


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input(spark, empty_input, name):
    result = JOBS[name](spark, empty_input)
    if name in REFERENCE_SQL:
        assert_matches_sql(result, REFERENCE_SQL[name], empty_input)
    else:
        assert result.isEmpty()
