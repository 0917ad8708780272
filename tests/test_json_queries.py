"""Queries over JSON payloads against a row-by-row Python computation."""

import pytest

import model
from support import assert_same_rows
from tickline.plans import jobs

CASES = ["full_quote_normalize", "price_quote_normalize", "provider_failover",
         "provider_fallback_share", "series_response_classify", "daily_bar_explode",
         "last_n_bars", "latest_intraday_bar", "envelope_decode"]


@pytest.mark.parametrize("name", CASES)
def test_matches_row_by_row_model(spark, base, name):
    actual = [tuple(r) for r in getattr(jobs, name)(spark, base).collect()]
    assert_same_rows(actual, getattr(model, name)(base))


def test_series_health_adds_up(spark, base):
    rows = jobs.series_health_report(spark, base).collect()
    expected = {}
    for _, symbol, kind, outcome in model.series_response_classify(base):
        expected.setdefault((symbol, kind), []).append(outcome)
    assert len(rows) == len(expected)
    for r in rows:
        outcomes = expected[(r.symbol, r.series)]
        assert r.requests == len(outcomes)
        assert r.ok + r.http_error + r.parse_error + r.api_error + r.rate_limited + r.empty == r.requests
        assert r.ok == outcomes.count("ok")
        assert r.ok_share == pytest.approx(r.ok / r.requests)
