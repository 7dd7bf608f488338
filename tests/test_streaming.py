"""Streams end with the same tables however their input is batched and wherever they stop."""

import os
from collections import Counter

import pytest

from tests.messy_input import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    append_source_file,
    employee,
    make_feed_message,
    collect_row_counts,
    stopping,
    make_pos_line,
    write_input,
)
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import ingest, live_sales, monitors, plain_sql
from tillhouse.streaming.runner import STREAM_SETTINGS, Pace

STREAMS = {
    ingest.stream_bronze_pos_ingest: plain_sql.INGESTED_LINES,
    live_sales.stream_silver_pos: plain_sql.LIVE_LINES,
    live_sales.stream_employee_monthly: plain_sql.LIVE_EMPLOYEE_MONTHS,
    live_sales.stream_daily_store_sales: plain_sql.DAILY_STORE_SALES,
    monitors.stream_feed_quality: plain_sql.HOURLY_FEED_QUALITY,
    monitors.stream_return_alerts: plain_sql.RETURN_ALERTS,
    monitors.stream_store_feed_gaps: plain_sql.STORE_FEED_GAPS,
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_batches_stops_and_repeated_batches(spark, tmp_path, warehouse_dir, stream):
    tables = generate_messy_tables(seed=2)
    given = write_input(tmp_path / "input", raw_employees=tables["raw_employees"])

    def deliver_third(part):
        for source in ("pos_feed", "pos_csv"):
            append_source_file(given, source, tables[source][part::3])

    deliver_third(0)
    stream(spark, given, warehouse_dir)

    deliver_third(1)
    with stopping(Warehouse, "_writer"):
        stream(spark, given, warehouse_dir)
    stream(spark, given, warehouse_dir)

    # Without its commit, Spark takes the last batch for unfinished and hands it over once more.
    for commit in list(tmp_path.glob("*/checkpoints/*/commits/*1*")):
        commit.unlink()
    deliver_third(2)
    assert (
        assert_matches_sql(stream(spark, given, warehouse_dir), STREAMS[stream], given)
        > 0
    )


def test_a_late_message_splits_or_closes_a_gap(spark, tmp_path, warehouse_dir):
    """The files, too, are dated long ago, as after a copy that preserves their times."""
    given = write_input(tmp_path / "input")

    def gap_hours(*hours):
        sent = [
            make_feed_message(hour, make_pos_line(hour), hours=hour) for hour in hours
        ]
        os.utime(append_source_file(given, "pos_feed", sent), times=(10**9, 10**9))
        gaps = monitors.stream_store_feed_gaps(spark, given, warehouse_dir).collect()
        assert spark.table(monitors.FEED_GAPS.full_name).count() == len(gaps)
        return sorted(gap.silent_seconds / 3600 for gap in gaps)

    assert gap_hours(0, 24, 100) == [76]
    assert gap_hours(52) == [28, 48]
    assert gap_hours(76) == [28]


def test_later_sales_withdraw_an_alert(spark, tmp_path, warehouse_dir):
    returns = [
        make_feed_message(number, make_pos_line(number, is_return=1))
        for number in range(3)
    ]
    sales = [
        make_feed_message(number, make_pos_line(number)) for number in range(3, 21)
    ]
    given = write_input(tmp_path / "input", pos_feed=returns + sales[:-1])
    alerts = monitors.stream_return_alerts(spark, given, warehouse_dir)
    assert collect_row_counts(alerts, "message_count", "return_count") == Counter(
        {(20, 3): 7}
    )

    append_source_file(given, "pos_feed", returns + sales[-1:])
    assert monitors.stream_return_alerts(spark, given, warehouse_dir).isEmpty()
    assert spark.table(monitors.RETURN_ALERTS.full_name).isEmpty()
    assert not any(spark.conf.get(name, None) for name in STREAM_SETTINGS)


@pytest.mark.parametrize(
    ("stream", "restated"),
    [
        (live_sales.stream_silver_pos, set()),
        (live_sales.stream_daily_store_sales, set()),
        (live_sales.stream_employee_monthly, {"period=202507"}),
    ],
    ids=["lines", "daily", "monthly"],
)
def test_a_correction_rewrites_one_day_of_lines(
    spark, tmp_path, warehouse_dir, stream, restated
):
    def sale(number, day, amount=20):
        line = make_pos_line(
            day, employee_id=day % 2, sale_date=f"2025-07-{day}", sale_amount=amount
        )
        return make_feed_message(number, line, hours=number)

    month = [sale(day, day) for day in range(10, 30)]
    staff = [employee(0), employee(1)]
    given = write_input(tmp_path / "input", pos_feed=month, raw_employees=staff)
    stream(spark, given, warehouse_dir)
    before = list_data_files(warehouse_dir)
    append_source_file(
        given, "pos_feed", [sale(50, 15, amount=77), sale(51, 17, amount=0)]
    )
    assert_matches_sql(stream(spark, given, warehouse_dir), STREAMS[stream], given)
    changed = {path.parent.name for path in before ^ list_data_files(warehouse_dir)}
    assert changed == {"day=20250715", "day=20250717", *restated}


def test_many_batches_share_the_partition_of_their_day(spark, tmp_path):
    given = write_input(tmp_path)
    line = ",".join(make_pos_line(1).values())
    for number in range(12):
        append_source_file(
            given,
            "pos_csv",
            [{"file_name": f"{number}.csv", "line_no": 2, "line": line}],
        )
    loaded = ingest.stream_bronze_pos_ingest(spark, given, pace=Pace(files_per_batch=1))
    name = ingest.INGESTED_LINES.full_name
    assert (
        loaded.count() == spark.table(name).select("batch_id").distinct().count() == 12
    )
    assert spark.sql(f"SHOW PARTITIONS {name}").count() <= 2


def test_a_batch_without_a_new_gap_leaves_the_gaps_alone(
    spark, tmp_path, warehouse_dir
):
    sent = [
        make_feed_message(hour, make_pos_line(hour), hours=hour)
        for hour in (0, 100, 101)
    ]
    given = write_input(tmp_path / "input", pos_feed=sent[:2])
    monitors.stream_store_feed_gaps(spark, given, warehouse_dir)
    before = list_data_files(f"{warehouse_dir}/gold")
    append_source_file(given, "pos_feed", sent[2:])
    assert monitors.stream_store_feed_gaps(spark, given, warehouse_dir).count() == 1
    assert list_data_files(f"{warehouse_dir}/gold") == before
