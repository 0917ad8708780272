"""Input that is almost right. All rows are made up for these tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tickline import schemas
from tickline.functions import jsontext, times
from tickline.operators import curated


def _column(spark, texts, expr):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    return [r[0] for r in rows.select(expr(F.col("t")).alias("x"), "i").orderBy("i").collect()]


def test_only_one_whole_json_object_counts(spark):
    texts = ['{"a":1}', ' {"a":NaN} ', "{}", '{"a":1}{"b":2}', '{"a":1} x}', "{'a':1}", '{"a":1},{"b":2}', "[1]", "5", "", None, '{"a"']
    assert _column(spark, texts, jsontext.is_json_object) == [True] * 3 + [False] * 9


def test_fields_of_the_wrong_kind_are_null(spark):
    texts = ['{"s":"x","n":1.5,"t":17}', '{"s":5,"n":"NaN","t":"18"}', '{"s":{"a":1},"n":true,"t":null}', '{"n":NaN}']
    got = _column(spark, texts, lambda t: jsontext.fields(t, "s STRING, n DOUBLE, t STRING", digits=("t",)))
    assert [tuple(r) for r in got[:3]] == [("x", 1.5, "17"), (None, None, "18"), (None, None, None)]
    assert got[3].n != got[3].n


def test_nan_is_written_as_a_number(spark):
    row = spark.range(1).select(jsontext.encode(F.lit("\"close\":\"NaN\"").alias("symbol"), F.lit(float("nan")).alias("close")))
    assert row.first()[0] == '{"symbol":"\\"close\\":\\"NaN\\"","close":NaN}'


def test_times_that_do_not_fit_are_null(spark):
    texts = ["1704205800", "17042058000000", "1704205800000000", "1704205800000000000", "1704205800\n", "2026-03-16 10:00:00\n"]
    assert _column(spark, texts, times.quote_time) == [dt.datetime(2024, 1, 2, 14, 30)] + [None] * 5


def _quotes(spark, days, **changed):
    rows = [{"symbol": f"S{i % 7}", "timestamp": str(1700000000 + i), "close": 1.0, "kafka_topic": "stock-data", "kafka_partition": 0,
             "kafka_offset": i, "kafka_timestamp": 0, "ingested_at": "2026-03-02T00:00:00", "data_type": "stock-data",
             "year": d.year, "month": d.month, "day": d.day} | changed for i, d in enumerate(days)]
    return spark.createDataFrame(rows, schemas.RAW_QUOTE)


def test_a_merge_spans_years_of_arrival_days(spark):
    path = f"{tempfile.mkdtemp(prefix='tickline-test-')}/stock_data"
    quotes = _quotes(spark, [dt.date(2020, 1, 1) + dt.timedelta(days=4 * i) for i in range(400)])
    assert curated.merge_quotes(spark, path, quotes).count() == 400
    assert curated.merge_quotes(spark, path, quotes).count() == 400


def test_a_day_has_one_file_in_symbol_order(spark):
    path = tempfile.mkdtemp(prefix="tickline-test-")
    curated.write_partitions(curated.quote_rows(_quotes(spark, [dt.date(2026, 3, 1 + i % 5) for i in range(500)])), path)
    rows = spark.read.parquet(path).select("symbol", "timestamp", F.input_file_name().alias("f"), "_metadata.row_index").collect()
    files = {}
    for r in sorted(rows, key=lambda r: r.row_index):
        files.setdefault(r.f, []).append((r.symbol, r.timestamp))
    assert len(files) == 5 and all(v == sorted(v) for v in files.values())


def test_a_reload_without_loadable_rows_empties_the_day(spark):
    root, day = tempfile.mkdtemp(prefix="tickline-test-"), dt.date(2026, 3, 2)
    alerts = spark.createDataFrame([], schemas.RAW_ALERT)
    for load in (lambda q: curated.load_day(spark, q, alerts, day, root), lambda q: curated.backfill_range(spark, q, alerts, day, day, root)):
        load(_quotes(spark, [day] * 3)).collect()
        assert curated.read_curated(spark, root, "stock_data").count() == 3
        load(_quotes(spark, [day] * 3, symbol="LONGER-THAN-TEN")).collect()
        assert curated.read_curated(spark, root, "stock_data").count() == 0


def test_one_failing_day_leaves_its_neighbours_loaded(spark):
    days = [dt.date(2026, 3, 1 + i) for i in range(5)]
    bad = F.when(F.col("day") == 3, F.raise_error(F.lit("unreadable"))).otherwise(F.col("close"))
    report = curated.backfill_range(spark, _quotes(spark, days).withColumn("close", bad.cast("double")), spark.createDataFrame([], schemas.RAW_ALERT),
                                    days[0], days[-1], tempfile.mkdtemp(prefix="tickline-test-"))
    assert [(r.quotes_status, r.quotes_rows) for r in report.orderBy("day").collect()] == \
        [("loaded", 1)] * 2 + [("failed", 0)] + [("loaded", 1)] * 2
