"""Typed-table loads: day loads replace their day, backfills report every day, merges are insert-only."""

import datetime as dt
import tempfile

import rows
from tickline.operators import curated

DAY1, DAY2, DAY3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)


def _raw(spark):
    quotes = rows.raw_quotes(
        spark, {}, {}, {"kafka_offset": 0}, {"symbol": "ABCDEFGHIJK"},
        {"day": 4, "kafka_timestamp": 1704380000000},
        {"day": 4, "kafka_timestamp": 1704380000001, "symbol": "MSFT"})
    alerts = rows.raw_alerts(spark, {}, {"day": 4}, {"day": 4, "timestamp": "bad"})
    return quotes, alerts


def test_day_load_replaces_its_day(spark):
    root = tempfile.mkdtemp(prefix="tickline-test-")
    quotes, alerts = _raw(spark)
    first = {r.table_name: r for r in curated.load_day(spark, quotes, alerts, DAY1, root).collect()}
    again = {r.table_name: r for r in curated.load_day(spark, quotes, alerts, DAY1, root).collect()}
    for report in (first, again):
        assert (report["stock_data"].status, report["stock_data"].rows_loaded,
                report["stock_data"].rows_rejected) == ("loaded", 2, 1)
        assert (report["stock_alerts"].status, report["stock_alerts"].rows_loaded) == ("loaded", 1)
    table = curated.read_curated(spark, root, "stock_data")
    assert table.count() == 2
    empty = {r.table_name: r.status for r in curated.load_day(spark, quotes, alerts, DAY2, root).collect()}
    assert empty == {"stock_data": "empty", "stock_alerts": "empty"}
    curated.load_day(spark, quotes, alerts, DAY3, root)
    assert curated.read_curated(spark, root, "stock_data").count() == 4
    assert curated.read_curated(spark, root, "stock_alerts").count() == 2


def test_backfill_reports_every_day(spark):
    root = tempfile.mkdtemp(prefix="tickline-test-")
    quotes, alerts = _raw(spark)
    report = {r.day: r for r in curated.backfill_range(spark, quotes, alerts, DAY1, DAY3, root).collect()}
    assert list(sorted(report)) == [DAY1, DAY2, DAY3]
    assert (report[DAY2].quotes_status, report[DAY2].alerts_status, report[DAY2].quotes_rows,
            report[DAY2].succeeded) == ("empty", "empty", 0, True)
    assert (report[DAY1].quotes_rows, report[DAY3].quotes_rows, report[DAY3].alerts_rows) == (2, 2, 1)
    curated.backfill_range(spark, quotes, alerts, DAY1, DAY3, root)
    assert curated.read_curated(spark, root, "stock_data").count() == 4
    assert curated.backfill_range(spark, quotes, alerts, DAY3, DAY1, root).count() == 0


def test_merge_is_insert_only_and_order_free(spark):
    quotes, _ = _raw(spark)
    part_a = quotes.where("day = 2")
    part_b = quotes.where("day = 4")
    key = lambda df: sorted((r.kafka_topic, r.kafka_partition, r.kafka_offset) for r in df.collect())
    all_at_once = key(curated.quote_rows(quotes))
    for first, second in ((part_a, part_b), (part_b, part_a)):
        path = f"{tempfile.mkdtemp(prefix='tickline-test-')}/stock_data"
        curated.merge_quotes(spark, path, first)
        before = {r.kafka_offset: r.loaded_at for r in curated.merge_quotes(spark, path, first).collect()}
        merged = curated.merge_quotes(spark, path, second)
        assert key(merged) == all_at_once
        kept = {r.kafka_offset: r.loaded_at for r in merged.collect() if r.kafka_offset in before}
        assert kept == before
        assert key(curated.merge_quotes(spark, path, quotes)) == all_at_once


def test_alert_merge_is_insert_only(spark):
    _, alerts = _raw(spark)
    path = f"{tempfile.mkdtemp(prefix='tickline-test-')}/stock_alerts"
    first = curated.merge_alerts(spark, path, alerts.where("day = 2"))
    stamp = {r.kafka_offset: r.loaded_at for r in first.collect()}
    merged = curated.merge_alerts(spark, path, alerts)
    assert merged.count() == curated.alert_rows(alerts).count() == 2
    assert {r.kafka_offset: r.loaded_at for r in merged.collect() if r.day == 2} == stamp


def test_a_failing_table_does_not_stop_the_other(spark):
    from pyspark.sql import functions as F
    root = tempfile.mkdtemp(prefix="tickline-test-")
    quotes, alerts = _raw(spark)
    broken = quotes.withColumn("symbol", F.raise_error(F.lit("storage unavailable")))
    report = {r.table_name: r for r in curated.load_day(spark, broken, alerts, DAY1, root).collect()}
    assert report["stock_data"].status == "failed" and report["stock_data"].rows_loaded == 0
    assert report["stock_alerts"].status == "loaded" and report["stock_alerts"].rows_loaded == 1
    days = {r.day: r for r in curated.backfill_range(spark, broken, alerts, DAY1, DAY2, root).collect()}
    assert days[DAY1].quotes_status == "failed" and not days[DAY1].succeeded
    assert days[DAY1].alerts_status == "loaded"
