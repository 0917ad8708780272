"""Plain-Python statements of what the JSON-reading queries return.

Each function reads the small test tables with pyarrow and applies the rule
row by row, so the Spark jobs can be checked against an independent,
brute-force computation.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
DIGITS = re.compile(r"[0-9]+")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
ISO_DATETIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
SERIES_KEYS = {"daily": "Time Series (Daily)", "intraday": "Time Series (1min)"}


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def json_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def num(v):
    return float(v) if is_number(v) else None


def iso_time(text):
    if text is None or not ISO_DATETIME.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace(" ", "T")[:26])
    except ValueError:
        return None


def decimal_text(v):
    return float(v) if isinstance(v, str) and DECIMAL.fullmatch(v) else None


def digits_text(v):
    return int(v) if isinstance(v, str) and DIGITS.fullmatch(v) else None


# Polls ----------------------------------------------------------------------

def full_quote(p):
    if p["primary_status"] != 200:
        return None
    obj = json_object(p["primary_body"])
    if obj is None or not is_number(obj.get("c")):
        return None
    v = obj.get("v")
    volume = int(v) if is_number(v) and v == v else None
    return (p["poll_id"], p["symbol"], p["polled_at"], num(obj.get("o")), num(obj.get("h")),
            num(obj.get("l")), float(obj["c"]), volume, "finnhub")


def price_quote(p):
    if p["fallback_status"] != 200:
        return None
    obj = json_object(p["fallback_body"])
    if obj is None:
        return None
    price = obj.get("price")
    text = price if isinstance(price, str) else (repr(price) if is_number(price) else None)
    close = decimal_text(text)
    if close is None:
        return None
    return (p["poll_id"], p["symbol"], p["polled_at"], None, None, None, close, None, "twelvedata")


def full_quote_normalize(base):
    return [r for r in map(full_quote, rows(base, "quote_polls")) if r]


def price_quote_normalize(base):
    return [r for r in map(price_quote, rows(base, "quote_polls")) if r]


def provider_failover(base):
    out = []
    for p in rows(base, "quote_polls"):
        r = full_quote(p) or price_quote(p)
        if r:
            out.append(r)
    return out


def provider_fallback_share(base):
    groups = {}
    for p in rows(base, "quote_polls"):
        g = groups.setdefault((p["symbol"], p["polled_at"].date()), [0, 0, 0, 0])
        g[0] += 1
        if full_quote(p):
            g[1] += 1
        elif price_quote(p):
            g[2] += 1
        else:
            g[3] += 1
    return [(s, d, n, a, b, c, b / n) for (s, d), (n, a, b, c) in groups.items()]


# Series ---------------------------------------------------------------------

def outcome(r):
    if r["status"] != 200:
        return "http_error"
    obj = json_object(r["body"])
    if obj is None:
        return "parse_error"
    if "Error Message" in obj:
        return "api_error"
    if "Note" in obj:
        return "rate_limited"
    series = obj.get(SERIES_KEYS.get(r["series"], ""))
    if series is None or series == {}:
        return "empty"
    return "ok"


def series_response_classify(base):
    return [(r["request_id"], r["symbol"], r["series"], outcome(r)) for r in rows(base, "series_responses")]


def typed_bar(bar):
    if not isinstance(bar, dict):
        return None
    o, h, l, c = (decimal_text(bar.get(k)) for k in ("1. open", "2. high", "3. low", "4. close"))
    v = digits_text(bar.get("5. volume"))
    if None in (o, h, l, c, v):
        return None
    return o, h, l, c, v


def daily_bars(base):
    out = {}
    for r in rows(base, "series_responses"):
        if r["series"] != "daily" or outcome(r) != "ok":
            continue
        bars = []
        for key, bar in json.loads(r["body"])["Time Series (Daily)"].items():
            t = typed_bar(bar)
            day = None
            if ISO_DATE.fullmatch(key):
                try:
                    day = dt.date.fromisoformat(key)
                except ValueError:
                    day = None
            if t is None or day is None:
                bars = None
                break
            bars.append((r["request_id"], r["symbol"], day, *t))
        if bars is not None:
            out[r["request_id"]] = bars
    return out


def daily_bar_explode(base):
    return [b for bars in daily_bars(base).values() for b in bars]


def last_n_bars(base, n=30):
    return [b for bars in daily_bars(base).values()
            for b in sorted(bars, key=lambda x: x[2], reverse=True)[:n]]


def latest_intraday_bar(base):
    out = []
    for r in rows(base, "series_responses"):
        if r["series"] != "intraday" or outcome(r) != "ok":
            continue
        series = json.loads(r["body"])["Time Series (1min)"]
        key = max(series)
        t = typed_bar(series[key])
        when = iso_time(key)
        if t is not None and when is not None:
            out.append((r["request_id"], r["symbol"], when, *t, "alpha_vantage"))
    return out


# Broker ---------------------------------------------------------------------

MESSAGE_TEXT = ("symbol", "timestamp", "date", "processed_at", "source", "data_type", "alert_type")
MESSAGE_NUMBERS = ("open", "high", "low", "close", "volume", "current_price", "threshold")


def distinct_records(base):
    seen = {}
    for r in rows(base, "broker_messages"):
        if r["topic"] in ("stock-data", "stock-alerts"):
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def text_field(name, v):
    if isinstance(v, str):
        return v
    if name == "timestamp" and isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return None


def decode(r):
    if r["value"] is None:
        return None
    try:
        text = r["value"].decode("utf-8")
    except UnicodeDecodeError:
        return None
    return json_object(text)


def envelope_decode(base):
    out = []
    for (topic, part, off), r in distinct_records(base).items():
        obj = decode(r)
        if obj is None:
            continue
        ms = int(r["timestamp"].timestamp() * 1000)
        key = r["key"].decode("utf-8") if r["key"] is not None else None
        fields = {k: text_field(k, obj.get(k)) for k in MESSAGE_TEXT}
        fields.update({k: num(obj.get(k)) for k in MESSAGE_NUMBERS})
        out.append((topic, part, off, key, ms, fields["symbol"], fields["timestamp"], fields["date"],
                    fields["open"], fields["high"], fields["low"], fields["close"], fields["volume"],
                    fields["processed_at"], fields["source"], fields["data_type"], fields["alert_type"],
                    fields["current_price"], fields["threshold"]))
    return out


def rules(base):
    return {r["symbol"]: (r["low"], r["high"]) for r in rows(base, "alert_rules")}


def alert_kind(close, low, high):
    if close is None or close != close:
        return None
    if high is not None and close > high:
        return "HIGH_PRICE", high
    if low is not None and close < low:
        return "LOW_PRICE", low
    return None


def stream_price_alerts(base):
    rs = rules(base)
    out = []
    for r in envelope_decode(base):
        if r[0] != "stock-data" or r[5] not in rs:
            continue
        fired = alert_kind(r[11], *rs[r[5]])
        if fired:
            out.append((r[1], r[2], r[5], fired[0], r[11], fired[1], iso_time(r[13])))
    return out


# Publishing -----------------------------------------------------------------

def iso_text(t: dt.datetime) -> str:
    return t.isoformat()


def live_quote_publish(base):
    """(poll_id, topic, key, parsed value) for every message the polls publish."""
    rs = rules(base)
    out = []
    for r in provider_failover(base):
        poll_id, symbol, polled_at, o, h, l, c, v, source = r
        key = symbol if symbol != "" else None
        epoch = int((polled_at - dt.datetime(1970, 1, 1)).total_seconds() // 1)
        out.append((poll_id, "stock-data", key, {
            "symbol": symbol, "timestamp": epoch, "open": o, "high": h, "low": l, "close": c,
            "volume": v, "processed_at": iso_text(polled_at), "source": source}))
        if symbol in rs:
            fired = alert_kind(c, *rs[symbol])
            if fired:
                out.append((poll_id, "stock-alerts", key, {
                    "symbol": symbol, "alert_type": fired[0], "current_price": c,
                    "threshold": fired[1], "timestamp": iso_text(polled_at)}))
    return out


def landed_quotes(base):
    """The raw quote rows that landing writes, without the landing clock."""
    out = []
    for r in envelope_decode(base):
        if r[0] != "stock-data":
            continue
        day = dt.datetime.fromtimestamp(r[4] / 1000, dt.timezone.utc).date()
        vol = r[12]
        volume = int(vol) if vol is not None and vol == vol and vol == int(vol) else None
        out.append((r[5], r[6], r[7], r[8], r[9], r[10], r[11], volume, r[13], r[14],
                    r[0], r[1], r[2], r[4], "stock-data", day.year, day.month, day.day))
    return out


def broker_lags(base):
    """Exact lags in milliseconds per (topic, broker day)."""
    groups = {}
    for r in envelope_decode(base):
        when = iso_time(r[13] if r[0] == "stock-data" else r[6])
        if when is None:
            continue
        event_ms = (when - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        day = dt.datetime.fromtimestamp(r[4] / 1000, dt.timezone.utc).date()
        groups.setdefault((r[0], day), []).append(r[4] - event_ms)
    return groups


def distinct_symbols_per_day(base):
    seen = {}
    for r in rows(base, "raw_quotes"):
        day = dt.date(r["year"], r["month"], r["day"])
        g = seen.setdefault(day, (set(), set()))
        g[0].add((r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]))
        if r["symbol"] is not None:
            g[1].add(r["symbol"])
    return {d: (len(k), len(s)) for d, (k, s) in seen.items()}


# Typed tables ---------------------------------------------------------------

def _quote_reason(r):
    if r["symbol"] is not None and len(r["symbol"]) > 10:
        return "symbol_too_long"
    if r["source"] is not None and len(r["source"]) > 50:
        return "source_too_long"
    if r["kafka_topic"] is not None and len(r["kafka_topic"]) > 50:
        return "topic_too_long"
    if r["data_type"] is not None and len(r["data_type"]) > 20:
        return "data_type_too_long"
    ts = r["timestamp"]
    if ts is not None and not DIGITS.fullmatch(ts) and iso_time(ts) is None:
        return "bad_timestamp"
    for field, reason in (("processed_at", "bad_processed_at"), ("ingested_at", "bad_ingested_at")):
        if r[field] is not None and iso_time(r[field]) is None:
            return reason
    return None


def _distinct(table_rows):
    seen = {}
    for r in table_rows:
        seen.setdefault((r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]), r)
    return list(seen.values())


def event_time(ts, date):
    if ts is not None and DIGITS.fullmatch(ts):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(ts))
    t = iso_time(ts)
    if t is not None:
        return t
    if date is not None and ISO_DATE.fullmatch(date):
        try:
            return dt.datetime.combine(dt.date.fromisoformat(date), dt.time())
        except ValueError:
            return None
    return None


def quote_load(base):
    """quote_load rows without loaded_at."""
    out = []
    for r in _distinct(rows(base, "raw_quotes")):
        if _quote_reason(r):
            continue
        v = r["volume"]
        volume = int(v) if v is not None and v == v and abs(v) < 2 ** 63 else None
        out.append((r["symbol"], event_time(r["timestamp"], r["date"]), r["open"], r["high"], r["low"],
                    r["close"], volume, iso_time(r["processed_at"]), r["source"], r["kafka_topic"],
                    r["kafka_partition"], r["kafka_offset"], r["kafka_timestamp"],
                    iso_time(r["ingested_at"]), r["data_type"], r["year"], r["month"], r["day"]))
    return out


def _alert_reason(r):
    if r["symbol"] is not None and len(r["symbol"]) > 10:
        return "symbol_too_long"
    if r["alert_type"] is not None and len(r["alert_type"]) > 20:
        return "alert_type_too_long"
    if r["kafka_topic"] is not None and len(r["kafka_topic"]) > 50:
        return "topic_too_long"
    if r["data_type"] is not None and len(r["data_type"]) > 20:
        return "data_type_too_long"
    if r["timestamp"] is not None and iso_time(r["timestamp"]) is None:
        return "bad_timestamp"
    if r["ingested_at"] is not None and iso_time(r["ingested_at"]) is None:
        return "bad_ingested_at"
    return None


def alert_load(base):
    """alert_load rows without loaded_at."""
    return [(r["symbol"], r["alert_type"], r["current_price"], r["threshold"], iso_time(r["timestamp"]),
             r["kafka_topic"], r["kafka_partition"], r["kafka_offset"], r["kafka_timestamp"],
             iso_time(r["ingested_at"]), r["data_type"], r["year"], r["month"], r["day"])
            for r in _distinct(rows(base, "raw_alerts")) if not _alert_reason(r)]


def envelope_rejects(base):
    out = []
    for (topic, part, off), r in distinct_records(base).items():
        if r["value"] is None:
            out.append((topic, part, off, None, "null_value"))
            continue
        try:
            text = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            out.append((topic, part, off, None, "not_utf8"))
            continue
        if json_object(text) is None:
            out.append((topic, part, off, text, "not_a_json_object"))
    return out
