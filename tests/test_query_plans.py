"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import get_executed_plan, settings
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans import views
from tillhouse.plans.dataset import RetailData
from tillhouse.plans.gold import gold_layer_publish


def test_partial_deduplication_runs_before_shuffle(spark, small_input):
    plan = get_executed_plan(RetailData(spark, small_input).lines())
    assert re.search(
        r"Exchange hashpartitioning\(record_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_cleaning_prunes_unused_columns(spark, small_input):
    plan = get_executed_plan(
        RetailData(spark, small_input).lines("year", "hours_worked")
    )
    assert "month_name" in plan and "product_name" not in plan and "store" not in plan


def test_filters_do_not_reparse_columns(spark, small_input):
    lines = RetailData(spark, small_input).lines("product_id").where("product_id > 0")
    plan = get_executed_plan(lines)
    assert plan.count("RLIKE(product_id") == plan.count("RLIKE(sale_amount") == 1


def test_cleaning_uses_single_shuffle(spark, small_input):
    assert (
        get_executed_plan(RetailData(spark, small_input).lines()).count("Exchange") == 1
    )


@pytest.fixture(scope="module")
def published(spark, small_input):
    gold_layer_publish(spark, small_input)


@pytest.mark.usefixtures("published")
@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.name)
def test_view_scans_pos_lines_once_and_avoids_full_month_sort(spark, view):
    plan = get_executed_plan(spark.table(f"gold.{view.name}"))
    assert plan.count("FileScan parquet spark_catalog.silver.pos_transactions") == 1
    assert not re.search(
        "percent_rank|SinglePartition|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.usefixtures("published")
@pytest.mark.parametrize(
    ("wanted", "period"), [("true", "2024"), ("month_num = 5", "202405")]
)
@pytest.mark.parametrize(
    "view",
    ["employee_monthly", "product_performance", "department_summary", "store_monthly"],
)
def test_filter_on_monthly_view_prunes_partitions(spark, view, wanted, period):
    query = f"SELECT * FROM gold.vw_{view} WHERE year = 2024 AND {wanted}"
    with settings(spark, {"maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(spark.sql(query))
    assert "EqualTo(year,2024)" in plan
    assert re.search(rf"PartitionFilters: \[[^]]*period[^]]* = {period}\)", plan)


@pytest.mark.usefixtures("published")
@pytest.mark.parametrize("view", ["monthly", "trend", "scorecard"])
def test_employee_filter_is_pushed_down_to_pos_scan(spark, view):
    with settings(spark, {"maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            spark.table(f"gold.vw_employee_{view}").where("employee_id = 100")
        )
    assert re.search(
        r"pos_transactions\[.*PushedFilters: .*Equal\w+\(employee_id,100\)", plan
    )


@pytest.mark.usefixtures("published")
def test_coaching_view_computes_rankings_once(spark):
    plan = get_executed_plan(spark.table("gold.vw_coaching_targets"))
    leading_keys = re.findall(r"- Exchange hashpartitioning\((\w+)", plan)
    assert len(leading_keys) < 11
    # Whether the sides of a null-safe join are shuffled depends on their sizes.
    assert len(leading_keys) - leading_keys.count("coalesce") <= 7
    assert plan.count(" Expand [") == 1


@pytest.mark.usefixtures("published")
def test_scorecard_revenue_needs_no_extra_scan_or_window(spark):
    query = """
        SELECT count(*), sum(total_sales) FROM gold.vw_employee_monthly
        UNION ALL SELECT count(*), sum(total_sales) FROM gold.vw_employee_scorecard"""
    plan = get_executed_plan(spark.sql(query))
    assert plan.count("FileScan parquet spark_catalog.silver.pos_transactions") == 1
    assert "Window" not in plan


def test_shared_employee_id_does_not_cause_partition_skew(spark):
    monthly = spark.range(30_000).selectExpr(
        "2025 AS year",
        "int(id % 10) AS month_num",
        "if(id < 10000, 0, id div 10) AS employee_id",
        *(f"string(id div 10) AS {name}" for name in views.PROFILE_COLUMNS),
        *(f"1.00 AS {name}" for name in views.METRICS),
    )
    sql_conf = {
        "shuffle.partitions": "40",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, sql_conf):
        trend = views.EMPLOYEE_TREND.over(monthly=monthly)
        counts = (
            trend.groupBy(spark_partition_id()).agg(count("prev_total_sales")).collect()
        )
    assert max(row_count for _, row_count in counts) < 2000


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts = spark.range(90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup = facts.groupBy("key").agg(F.min("id").alias("first_id"))
    joined = (
        join_null_safe(facts, lookup, ["key"], "left")
        .groupBy("key")
        .sum("id", "first_id")
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "60",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(joined)
