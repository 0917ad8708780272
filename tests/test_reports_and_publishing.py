"""Approximate reports within their error bounds; published and landed messages."""

import bisect
import datetime as dt
import json

import model
from support import assert_same_rows
from tickline.plans import jobs


def test_lag_quantiles_within_rank_error(spark, base):
    exact = model.broker_lags(base)
    rows = jobs.ingest_lag_quantiles(spark, base).collect()
    assert {(r.topic, r.day) for r in rows} == set(exact)
    for r in rows:
        lags = sorted(exact[(r.topic, r.day)])
        n = len(lags)
        assert r.records == n and r.max_lag_ms == lags[-1]
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo, hi = bisect.bisect_left(lags, value), bisect.bisect_right(lags, value)
            # some rank of the returned value lies within 0.01 * n of q * n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_symbol_estimate_within_five_percent(spark, base):
    exact = model.distinct_symbols_per_day(base)
    rows = jobs.daily_symbol_count_estimate(spark, base).collect()
    assert {r.arrival_date for r in rows} == set(exact)
    for r in rows:
        records, symbols = exact[r.arrival_date]
        assert r.records == records
        assert abs(r.symbols_estimate - symbols) <= 0.05 * symbols


def test_live_quote_publish_matches_model(spark, base):
    rows = jobs.live_quote_publish(spark, base).collect()
    actual = [(r.poll_id, r.topic, r.key, json.loads(r.value)) for r in rows]
    expected = model.live_quote_publish(base)
    as_text = lambda rs: sorted(json.dumps(list(x), sort_keys=True, default=str) for x in rs)
    assert as_text(actual) == as_text(expected)


def test_daily_history_publish_sends_seven_newest_bars(spark, base):
    clock = dt.datetime(2026, 3, 30, 12, 0, 0)
    df = jobs.daily_history_publish(spark, base, processed_at=clock)
    expected = [(b[0], "stock-data", b[1] or None, b[1], b[2].isoformat(), *b[3:8],
                 "2026-03-30T12:00:00", "alpha_vantage_historical", "daily")
                for b in model.last_n_bars(base, 7)]
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_quote_feed_holds_live_and_historical_messages(spark, base):
    clock = dt.datetime(2026, 3, 30, 12, 0, 0)
    rows = [(r.poll_id, r.request_id, r.topic, r.key, json.loads(r.value)["source"]) for r in
            jobs.quote_feed(spark, base, processed_at=clock).collect()]
    live = [(m[0], None, m[1], m[2], m[3]["source"]) for m in model.live_quote_publish(base) if m[1] == "stock-data"]
    history = [(None, b[0], "stock-data", b[1] or None, "alpha_vantage_historical") for b in model.last_n_bars(base, 7)]
    assert_same_rows(rows, live + history)
