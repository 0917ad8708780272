"""Closest partners by returns and the consumer's backlog, against plain Python."""

import datetime as dt
import random
import statistics
from bisect import bisect_right
from collections import defaultdict

import model
import numpy as np
import pandas as pd
import pytest
from support import assert_same_rows

from tickline.operators import correlation
from tickline.plans import jobs

EPOCH = dt.datetime(1970, 1, 1)
HOUR = dt.timedelta(hours=1)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _partners(closes, k, min_days):
    """Each symbol's best partners from ``{symbol: {date: close}}``, pair by pair."""
    returns = {}
    for symbol, bars in closes.items():
        days = sorted(d for d, close in bars.items() if close > 0)
        returns[symbol] = {day: bars[day] / bars[before] - 1 for before, day in zip(days, days[1:])}
    rows = []
    for symbol, own in returns.items():
        found = []
        for peer, other in returns.items():
            common = sorted(own.keys() & other.keys())
            x, y = [own[d] for d in common], [other[d] for d in common]
            if peer != symbol and len(common) >= min_days and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(statistics.correlation(x, y), 6), peer, len(common)))
        rows += [(symbol, peer, i, n, -r) for i, (r, peer, n) in enumerate(sorted(found)[:k], 1)]
    return rows


@pytest.mark.parametrize("block", [3, 512])
def test_correlated_symbols_of_made_up_prices(spark, monkeypatch, block):
    monkeypatch.setattr(correlation, "BLOCK_SYMBOLS", block)
    rng, start = random.Random(5), dt.date(2024, 1, 1)
    closes = defaultdict(dict)
    for i in range(14):
        price = 100.0
        for day in range(60):
            price *= 1 + rng.gauss(0, 0.02)
            if rng.random() < 0.8:
                closes[f"S{i}"][start + dt.timedelta(day)] = price
    closes["copy"] = dict(closes["S1"])
    closes["Copy"] = dict(closes["S1"])
    closes["é"] = {d: 300 - p for d, p in closes["S2"].items()}
    closes["flat"] = {d: 5.0 for d in closes["S3"]}
    # Doubles each day, so its returns are equal, but for one jump on a date that few others have.
    closes["steady"] = {start + dt.timedelta(d): 2.0 ** d * (3 if d > 59 else 1) for d in range(62)}
    closes["short"] = {start + dt.timedelta(d): 1.0 + d % 3 for d in range(5)}
    closes["zero"] = {d: 0.0 if d.day % 5 == 0 else p for d, p in closes["S4"].items()}
    history = spark.createDataFrame([(s, d, c) for s, bars in closes.items() for d, c in bars.items()],
                                    "symbol string, bar_date date, close double")
    for k, min_days in ((3, 20), (50, 2)):
        assert_same_rows(_rows(correlation.correlated_symbols(history, k, min_days)), _partners(closes, k, min_days))


def test_correlated_symbols_of_bar_history(spark, base):
    closes = defaultdict(dict)
    for r in jobs.bar_history_build(spark, base).collect():
        closes[r.symbol][r.bar_date] = r.close
    want = _partners(closes, 4, 5)
    assert want
    assert_same_rows(_rows(jobs.correlated_symbols(spark, base, 4, 5)), want)


def test_no_symbols_have_no_partners(spark):
    empty = spark.createDataFrame([], "symbol string, bar_date date, close double")
    assert correlation.correlated_symbols(empty).count() == 0


def test_long_histories_are_compared_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    dates = [np.sort(rng.choice(400, 300, replace=False)) for _ in range(6)]
    block = pd.DataFrame({"symbol": list("abcdef"), "dates": dates, "returns": [rng.normal(0, 0.01, 300) for _ in dates]})
    whole = correlation._correlations(block, block, 20)
    monkeypatch.setattr(correlation, "_DATES_AT_ONCE", 7)
    parts = correlation._correlations(block, block, 20)
    assert (whole[0] == parts[0]).all()
    np.testing.assert_allclose(whole[1], parts[1], atol=1e-12)


def _backlog(records):
    """Rows per partition and hour from ``{(topic, partition, offset): (arrival, landing)}``, moment by moment."""
    sources = defaultdict(list)
    for (topic, partition, _), times in records.items():
        sources[topic, partition].append(times)
    rows = []
    for source, times in sources.items():
        arrivals, landings = sorted(a for a, _ in times), sorted(b for _, b in times)

        def waiting(at):
            return bisect_right(arrivals, at) - bisect_right(landings, at)

        by_hour = defaultdict(set)
        for at in arrivals + landings:
            by_hour[at.replace(minute=0, second=0, microsecond=0)].add(at)
        for hour, moments in by_hour.items():
            rows.append((*source, hour, sum(hour <= a < hour + HOUR for a in arrivals), sum(hour <= b < hour + HOUR for b in landings),
                         max(waiting(at) for at in moments | {hour}), waiting(hour + HOUR - dt.timedelta(microseconds=1))))
    return rows


def test_consumer_lag_history(spark, base):
    records = {}
    for r in model.rows(base, "raw_quotes") + model.rows(base, "raw_alerts"):
        landing = model.iso_time(r["ingested_at"])
        if landing:
            arrival = EPOCH + dt.timedelta(milliseconds=r["kafka_timestamp"])
            records[r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]] = arrival, max(arrival, landing)
    assert_same_rows(_rows(jobs.consumer_lag_history(spark, base)), _backlog(records))
