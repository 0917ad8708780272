"""Trends, risk, alert outcomes, breaches, quality, compaction and candles against plain Python, row by row."""

import datetime as dt
import math
import statistics
import tempfile
from collections import defaultdict
from itertools import groupby

import model
import pytest
from support import assert_same_rows

from tickline import schemas
from tickline.operators import quality, slices
from tickline.plans import jobs
from tickline.streaming import live


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _history(base):
    requested = {r["request_id"]: r["requested_at"] for r in model.rows(base, "series_responses")}
    bars = defaultdict(list)
    for request, symbol, day, *values in model.daily_bar_explode(base):
        bars[symbol, day].append((requested[request], request, tuple(values)))
    return {k: (*max(v)[2], max(v)[1], len(v), len({x[2] for x in v})) for k, v in bars.items()}


def _closes(base):
    by_symbol = defaultdict(list)
    for (symbol, day), bar in sorted(_history(base).items()):
        by_symbol[symbol].append((day, bar[3]))
    return by_symbol


def test_bar_history(spark, base):
    assert_same_rows(_rows(jobs.bar_history_build(spark, base)), [(*k, *v) for k, v in _history(base).items()])


def test_trend_crossings(spark, base):
    want = []
    for symbol, bars in _closes(base).items():
        side = 0
        for i in range(7, len(bars)):
            short, long = (round(sum(c for _, c in bars[i - n + 1:i + 1]) / n, 6) for n in (3, 8))
            now = (short > long) - (short < long)
            if now and side == -now:
                want.append((symbol, bars[i][0], "up" if now > 0 else "down", bars[i][1], short, long))
            side = now or side
    assert want
    assert_same_rows(_rows(jobs.trend_crossings(spark, base, 3, 8)), want)


def test_market_risk(spark, base):
    returns, by_date, falls, counts = defaultdict(dict), defaultdict(list), {}, {}
    for symbol, bars in _closes(base).items():
        bars = [b for b in bars if b[1] > 0]
        for (_, before), (day, close) in zip(bars, bars[1:]):
            returns[symbol][day] = close / before - 1
            by_date[day].append(close / before - 1)
        peaks = [max(c for _, c in bars[:i + 1]) for i in range(len(bars))]
        if bars:
            falls[symbol], counts[symbol] = max((p - c) / p for p, (_, c) in zip(peaks, bars)), len(bars)
    want = []
    for symbol, n in counts.items():
        own = list(returns[symbol].values())
        market = [statistics.fmean(by_date[d]) for d in returns[symbol]]
        varies = len(own) > 1 and len(set(own)) > 1 and len(set(market)) > 1
        want.append((symbol, n, statistics.stdev(own) if len(own) > 1 else None, falls[symbol],
                     statistics.correlation(own, market) if varies else None))
    assert_same_rows(_rows(jobs.market_risk_report(spark, base)), want)


def _live_quotes(base):
    """(time, partition, offset, close) of each symbol's loaded live quotes in order."""
    quotes = defaultdict(list)
    for r in model.quote_load(base):
        if r[0] is not None and r[1] is not None and r[5] is not None and not math.isnan(r[5]) and r[8] != "alpha_vantage_historical":
            quotes[r[0]].append((r[1], r[10], r[11], r[5]))
    return {k: sorted(v) for k, v in quotes.items()}


@pytest.mark.parametrize("unit", ["HOUR", "MONTH"])
def test_alert_outcomes(spark, base, monkeypatch, unit):
    monkeypatch.setattr(slices, "SLICE", unit)
    quotes, want = _live_quotes(base), []
    for r in model.alert_load(base):
        symbol, kind, price, _, at, topic, partition, offset = r[:8]
        mine = quotes.get(symbol, []) if at else []
        now = [q[3] for q in mine if q[0] <= at]
        later = [q[3] for q in mine if at < q[0] <= at + dt.timedelta(hours=24)]
        after = later[-1] if later else None
        outcome = "unknown" if after is None or price is None or price != price or kind not in ("HIGH_PRICE", "LOW_PRICE") else \
            "unchanged" if after == price else "continued" if (after > price) == (kind == "HIGH_PRICE") else "reverted"
        want.append((topic, partition, offset, symbol, kind, price, at, now[-1] if now else None, after, outcome))
    assert_same_rows(_rows(jobs.alert_outcomes(spark, base)), want)


@pytest.mark.parametrize("unit", ["HOUR", "MONTH"])
def test_breach_episodes(spark, base, monkeypatch, unit):
    monkeypatch.setattr(slices, "SLICE", unit)
    rules, records, want = model.rules(base), defaultdict(list), []
    for r in model._distinct(model.rows(base, "raw_quotes")):
        at = model.event_time(r["timestamp"], None)
        if r["symbol"] in rules and at and r["close"] is not None and r["close"] == r["close"]:
            records[r["symbol"]].append((at, r["kafka_partition"], r["kafka_offset"], r["close"]))
    for symbol, rows in records.items():
        rows.sort()
        for kind, run in groupby(rows, key=lambda q: model.alert_kind(q[3], *rules[symbol])):
            run = list(run)
            if kind:
                prices = [q[3] for q in run]
                want.append((symbol, *kind, run[0][0], run[-1][0], len(run), max(prices) if kind[0] == "HIGH_PRICE" else min(prices),
                             run[-1] == rows[-1], run[0][1], run[0][2]))
    assert want
    assert_same_rows(_rows(jobs.breach_episodes(spark, base)), want)


def test_quality_gate(spark, base):
    counts, failed = defaultdict(int), defaultdict(int)
    above = lambda a, b: a is not None and b is not None and a > b
    names = ("no_time", "no_price", "broken_bar", "odd_symbol")
    bad_records = 0
    for r in model._distinct(model.rows(base, "raw_quotes")):
        day = dt.date(r["year"], r["month"], r["day"])
        o, h, l, c = (r[k] for k in ("open", "high", "low", "close"))
        fails = (model.event_time(r["timestamp"], r["date"]) is None, not (c is not None and c > 0),
                 above(l, h) or above(l, o) or above(o, h) or above(l, c) or above(c, h),
                 not r["symbol"] or any(x not in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.-" for x in r["symbol"]))
        counts[day] += 1
        bad_records += any(fails)
        for name, fail in zip(names, fails):
            failed[day, name] += fail
    want = [(d, name, n, failed[d, name], failed[d, name] / n, failed[d, name] / n <= 0.01) for d, n in counts.items() for name in names]
    assert_same_rows(_rows(jobs.raw_quality_gate(spark, base)), want)
    raw = jobs._raw_quotes(spark, base)
    assert quality.failing_records(raw).count() == bad_records


def test_compaction(spark, base):
    report = jobs.raw_zone_compact(spark, base).collect()
    for table, zone in (("raw_quotes", "stock-data"), ("raw_alerts", "alerts")):
        rows = model.rows(base, table)
        mine = [r for r in report if r.zone == zone]
        assert (sum(r.rows_before for r in mine), sum(r.records for r in mine)) == (len(rows), len(model._distinct(rows)))
    folder = tempfile.mkdtemp(prefix="tickline-test-") + "/zone"
    raw = jobs._raw_quotes(spark, base)
    raw.repartition(6).write.partitionBy("year", "month", "day").parquet(folder)
    want = _rows(raw.distinct())
    old = quality.compact_zone(spark, folder, schemas.RAW_QUOTE)
    assert_same_rows(_rows(spark.read.schema(schemas.RAW_QUOTE).parquet(folder)), want)
    assert spark.read.parquet(old).count() == raw.count()
    files = spark.read.parquet(folder).selectExpr("input_file_name() AS f", "year", "month", "day").distinct().groupBy("year", "month", "day").count()
    assert files.agg({"count": "max"}).first()[0] == 1


def _candles(base):
    hours = defaultdict(list)
    for r in model.envelope_decode(base):
        at = model.event_time(r[6], None)
        if r[0] == "stock-data" and at and r[11] is not None and r[11] == r[11]:
            hours[r[5], at.replace(minute=0, second=0, microsecond=0)].append((at, r[1], r[2], r[11]))
    return [(*k, min(v)[3], max(q[3] for q in v), min(q[3] for q in v), max(v)[3], len(v)) for k, v in hours.items()]
