"""Hand-made edge cases for each operator, including odd rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

import rows
from tickline.functions import numbers, times
from tickline.operators import (alerts, curated, polls, views)

FULL = '{"o":10.0,"h":12.0,"l":9.5,"c":11.0,"v":300}'


def by_id(df, key="poll_id"):
    return {r[key]: r for r in df.collect()}


def test_full_quote_acceptance(spark):
    df = rows.polls(spark, (1, "AAPL", 200, '{"c":0}', None, None),
                    (2, "AAPL", 200, '{"c":null}', None, None),
                    (3, "AAPL", 429, FULL, None, None),
                    (4, "AAPL", 200, '{"c":NaN,"o":1}', None, None),
                    (5, "AAPL", 200, '{"c":1.5', None, None),
                    (6, "AAPL", 200, '{"c":"12.5"}', None, None),
                    (7, "AAPL", None, None, None, None),
                    (8, "aapl ", 200, FULL, None, None))
    out = by_id(polls.full_quote_normalize(df))
    assert set(out) == {1, 4, 8}
    assert out[1].close == 0.0 and out[1].open is None
    assert math.isnan(out[4].close)
    assert out[8].symbol == "aapl " and out[8].volume == 300 and out[8].source == "finnhub"


def test_price_quote_acceptance(spark):
    df = rows.polls(spark, (1, "A", None, None, 200, '{"price":"11.25"}'),
                    (2, "A", None, None, 200, '{"price":"n/a"}'),
                    (3, "A", None, None, 200, '{}'),
                    (4, "A", None, None, 500, '{"price":"11.25"}'),
                    (5, "A", None, None, 200, '{"price":12}'),
                    (6, "A", None, None, 200, '{"price":null}'))
    out = by_id(polls.price_quote_normalize(df))
    assert set(out) == {1, 5}
    assert out[1].close == 11.25 and out[1].open is None and out[1].volume is None
    assert out[5].close == 12.0 and out[5].source == "twelvedata"


def test_failover_takes_whole_records(spark):
    df = rows.polls(spark, (1, "A", 200, '{"o":1,"h":2,"l":0.5,"c":1.5}', 200, '{"price":"9"}'),
                    (2, "A", 503, "<html>oops</html>", 200, '{"price":"9.5"}'),
                    (3, "A", None, None, 200, '{"price":"n/a"}'))
    out = by_id(polls.provider_failover(df))
    assert set(out) == {1, 2}
    assert out[1].close == 1.5 and out[1].volume is None and out[1].source == "finnhub"
    assert out[2].close == 9.5 and out[2].open is None and out[2].source == "twelvedata"


def test_watchlist_is_exact(spark):
    df = rows.polls(spark, (1, "ABC", None, None, None, None), (2, "abc", None, None, None, None),
                    (3, "ABC ", None, None, None, None), (4, "XYZ", None, None, None, None))
    assert {r.poll_id for r in polls.watchlist_filter(df, "ABC,ABC,Q").collect()} == {1}
    assert polls.watchlist_filter(df, "").count() == 0


def _series(bars: dict, key="Time Series (Daily)"):
    return json.dumps({"Meta Data": {}, key: bars})


def _bar(o="10", h="12", lo="9.5", c="11", v="300"):
    return {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. volume": v}


def test_event_time_encodings(spark):
    df = spark.createDataFrame([("1704205800", None), ("2024-01-02T14:30:00", None),
                                (None, "2024-01-02"), ("n/a", "2024-01-02"), ("n/a", "bad"),
                                ("2024-02-30T00:00:00", None)], "ts STRING, d STRING")
    got = [r[0] for r in df.select(times.event_time(F.col("ts"), F.col("d"))).collect()]
    assert got == [dt.datetime(2024, 1, 2, 14, 30), dt.datetime(2024, 1, 2, 14, 30),
                   dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2), None, None]


def test_pct_change_rounds_half_up_and_guards(spark):
    df = spark.createDataFrame([(3220.0, 3200.0), (1.0, 0.0), (None, 1.0), (float("nan"), 1.0),
                                (153.0, 150.0), (302.0, 300.0)], "n DOUBLE, b DOUBLE")
    got = [r[0] for r in df.select(numbers.pct_change(F.col("n"), F.col("b"))).collect()]
    assert got[0] == 0.63 and got[1] is None and got[2] is None and math.isnan(got[3])
    assert got[4] == 2.0 and got[5] == 0.67


def test_price_alert_bounds(spark):
    closes = [200.0, 150.0, 200.01, 149.99, float("nan"), None, 201.0]
    raw = rows.raw_quotes(spark, *[{"close": c} for c in closes], {"symbol": "ZZZ", "close": 999.0})
    got = {r.kafka_offset: (r.alert_type, r.threshold)
           for r in alerts.price_alerts(raw, rows.rules(spark)).collect()}
    assert got == {2: ("HIGH_PRICE", 200.0), 3: ("LOW_PRICE", 150.0), 6: ("HIGH_PRICE", 200.0)}


def test_daily_summary_uses_min_open_and_max_close(spark):
    raw = rows.raw_quotes(spark, {"open": 10.0, "close": 12.0}, {"open": 8.0, "close": 15.0},
                          {"open": 11.0, "close": 9.0},
                          {"source": "twelvedata", "open": None, "high": None, "low": None,
                           "volume": None, "timestamp": "1704292200"})
    out = {r.trade_date: r for r in views.daily_summary(curated.quote_rows(raw)).collect()}
    day = out[dt.date(2024, 1, 2)]
    assert (day.day_open, day.day_close, day.daily_change_pct, day.data_points) == (8.0, 15.0, 87.5, 3)
    bare = out[dt.date(2024, 1, 3)]
    assert bare.day_open is None and bare.total_volume is None and bare.daily_change_pct is None
    assert bare.day_close == 11.0 and bare.data_points == 1


def test_latest_prices_tie_break_and_zero_open(spark):
    raw = rows.raw_quotes(spark, {"kafka_offset": 5, "close": 1.0},
                          {"kafka_offset": 7, "close": 2.0, "open": 0.0},
                          {"kafka_offset": 9, "timestamp": "n/a", "date": None, "close": 3.0})
    r = views.latest_prices(curated.quote_rows(raw)).collect()[0]
    assert r.current_price == 2.0 and r.daily_change_pct is None


def test_recent_alerts_window(spark):
    as_of = dt.datetime(2024, 1, 31)
    raw = rows.raw_alerts(spark, {"timestamp": "2024-01-24T00:00:00"},
                          {"timestamp": "2024-01-23T23:59:59.999999"},
                          {"timestamp": "2024-02-05T00:00:00"}, {"timestamp": None},
                          {"timestamp": "2024-01-30T00:00:00", "threshold": 0.0})
    got = views.recent_alerts(curated.alert_rows(raw), as_of).collect()
    assert [r.timestamp for r in got] == [dt.datetime(2024, 2, 5), dt.datetime(2024, 1, 30),
                                          dt.datetime(2024, 1, 24)]
    assert got[1].threshold_deviation_pct is None and got[0].threshold_deviation_pct == 0.5


def test_load_rejects_and_nulls(spark):
    raw = rows.raw_quotes(spark, {"symbol": "ABCDEFGHIJK"}, {"timestamp": "n/a"},
                          {"volume": None}, {"symbol": None}, {"processed_at": "yesterday"},
                          {"source": "s" * 51}, {"volume": 123.7})
    alerts_raw = rows.raw_alerts(spark, {"alert_type": "HIGH_PRICE_SUSTAINED_BREACH"},
                                 {"timestamp": "not-a-time"}, {"timestamp": None})
    reasons = {(r.table_name, r.kafka_offset): r.reason
               for r in curated.load_reject_report(raw, alerts_raw).collect()}
    assert reasons == {("stock_data", 0): "symbol_too_long", ("stock_data", 1): "bad_timestamp",
                       ("stock_data", 4): "bad_processed_at", ("stock_data", 5): "source_too_long",
                       ("stock_alerts", 0): "alert_type_too_long",
                       ("stock_alerts", 1): "bad_timestamp"}
    loaded = {r.kafka_offset: r for r in curated.quote_rows(raw).collect()}
    assert set(loaded) == {2, 3, 6} and loaded[2].volume is None and loaded[6].volume == 123


def test_alert_rule_audit_verdicts(spark):
    raw = rows.raw_alerts(spark, {"symbol": "ZZZ"}, {"alert_type": "PRICE_ALERT"},
                          {"threshold": 199.0}, {"current_price": 200.0},
                          {}, {"alert_type": "LOW_PRICE", "current_price": 149.0, "threshold": 150.0},
                          {"current_price": float("nan")})
    got = {r.kafka_offset: r.verdict for r in alerts.alert_rule_audit(raw, rows.rules(spark)).collect()}
    assert got == {0: "no_rule", 1: "other_type", 2: "bound_mismatch", 3: "not_breached",
                   4: "consistent", 5: "consistent", 6: "not_breached"}


def test_watchlist_table_join(spark):
    df = rows.polls(spark, (1, "ABC", None, None, None, None), (2, "abc", None, None, None, None))
    watch = spark.createDataFrame([("ABC",), ("ABC",), ("XYZ",)], "symbol STRING")
    assert [r.poll_id for r in polls.watchlist_join(df, watch).collect()] == [1]


def test_price_numbers_and_texts(spark):
    df = rows.polls(spark, (1, "A", None, None, 200, '{"price":1e2}'),
                    (2, "A", None, None, 200, '{"price":"1e2"}'),
                    (3, "A", None, None, 200, '{"price":"NaN"}'),
                    (4, "A", None, None, 200, '{"price":NaN}'),
                    (5, "A", None, None, 200, '{"price":"12.50"}'),
                    (6, "A", None, None, 200, '{"price":-3}'))
    out = {r.poll_id: r.close for r in polls.price_quote_normalize(df).collect()}
    assert out == {1: 100.0, 5: 12.5, 6: -3.0}
