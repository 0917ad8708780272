"""Summary versions and closing prices against plain Python, row by row."""

import datetime as dt
import math
from collections import defaultdict

import model
from support import assert_same_rows

from tickline.operators.history import closing_prices
from tickline.plans import jobs


def _best(pick, values):
    """Min or max without nulls; NaN is above every number."""
    return pick((v for v in values if v is not None), key=lambda v: (math.isnan(v), v), default=None)


def test_summary_versions(spark, base):
    groups = defaultdict(list)
    for r in model.quote_load(base):
        if r[14] == "stock-data":
            groups[r[0], r[1] and r[1].date()].append((dt.date(*r[15:18]), r))
    want = []
    for (symbol, day), rows in groups.items():
        before, arrivals = None, sorted({a for a, _ in rows})
        for arrived, following in zip(arrivals, [*arrivals[1:], None]):
            known = [r for a, r in rows if a <= arrived]
            prices = [_best(pick, [r[i] for r in known]) for pick, i in ((min, 2), (max, 3), (min, 4), (max, 5))]
            volumes = [r[6] for r in known if r[6] is not None]
            text = str(prices)  # two NaNs are equal as text
            want.append((symbol, day, arrived, *prices, sum(volumes) if volumes else None, len(known),
                         sum(a == arrived for a, _ in rows), before is not None and text != before, following))
            before = text
    got = jobs.daily_summary_history(spark, base)
    assert_same_rows([tuple(r) for r in got.drop("daily_change_pct").collect()], want)
    newest = got.where("valid_until IS NULL").drop("arrival_date", "new_points", "prices_changed", "valid_until")
    assert_same_rows([tuple(r) for r in newest.collect()], [tuple(r) for r in jobs.daily_summary(spark, base).collect()])


def test_closing_price_book(spark, base):
    best = {}
    for r in model.quote_load(base):
        symbol, at, close, source, place = r[0], r[1], r[5], r[8], (r[10], r[11])
        if symbol is None or at is None or close is None or not 0 < close < math.inf:
            continue
        bar = source == "alpha_vantage_historical"
        key = (bar, place if bar else (at, *place))
        held = best.get((symbol, at.date()))
        if held is None or key > held[0]:  # a bar comes before any live quote
            best[symbol, at.date()] = (key, close)
    start, end = dt.date(2026, 3, 10), dt.date(2026, 4, 2)
    by_symbol = defaultdict(dict)
    for (symbol, day), (key, close) in best.items():
        by_symbol[symbol][day] = (close, day, "bar" if key[0] else "live")
    want = []
    for symbol, days in by_symbol.items():
        for n in range((end - start).days + 1):
            day = start + dt.timedelta(days=n)
            if known := [d for d in days if d <= day]:
                want.append((symbol, day, *days[max(known)]))
    assert_same_rows([tuple(r) for r in jobs.closing_price_book(spark, base, start, end).collect()], want)
    days = [r.day for r in jobs.closing_price_book(spark, base).select("day").distinct().collect()]
    arrivals = [dt.date(r["year"], r["month"], r["day"]) for r in model.rows(base, "raw_quotes")]
    assert max(days) == max(arrivals) and min(days) >= min(arrivals)


def test_no_quotes_give_no_prices(spark):
    none = spark.createDataFrame([], "symbol string, timestamp timestamp_ntz, close double, source string, kafka_partition int, kafka_offset bigint")
    assert closing_prices(none, dt.date(2026, 1, 1), dt.date(2026, 1, 9)).count() == 0
