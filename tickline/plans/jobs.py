"""Batch jobs over a folder of pipeline tables.

Each job takes ``(spark, base)``, where ``base`` is a folder holding the tables
as ``<name>.parquet`` (``quote_polls``, ``series_responses``,
``broker_messages``, ``raw_quotes``, ``raw_alerts``, ``alert_rules``), and
returns a lazy DataFrame. Jobs that load tables or publish messages write below
the session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote.

The job defaults below describe the four-week period the pipeline's captured
data covers; the operators they call take any values.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline import schemas
from tickline.operators import (alerts, correlation, curated, dashboard, envelope, history, ingest, polls, publish,
                                quality, series, slices, trends, views)
from tickline.session import fresh_dir
from tickline.sources import broker, files, tables

# Defaults of the parameterised jobs.
SCAN_DAY = dt.date(2026, 3, 16)
DASHBOARD_SYMBOL = "QRLX"
ALERTS_AS_OF = dt.datetime(2026, 3, 30, 0, 0, 0)
ALERT_DAYS = 7
BACKFILL_START, BACKFILL_END = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
GAP_START, GAP_END = dt.date(2026, 3, 2), dt.date(2026, 3, 29)
WATCHLIST = "QRLX,WBFI,MFLW,qrlx,QRLX "
TOP_MOVERS = 10
LAST_BARS = 30


def _raw_quotes(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_raw_zone(spark, tables.table_path(base, "raw_quotes"), "quotes")


def _raw_alerts(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_raw_zone(spark, tables.table_path(base, "raw_alerts"), "alerts")


def _records(spark: SparkSession, base: str) -> DataFrame:
    return broker.read_records(spark, tables.table_path(base, "broker_messages"))


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "alert_rules").select("symbol", "low", "high")


def _polls(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "quote_polls")


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "series_responses")


def _quote_rows(spark: SparkSession, base: str, columns: list[str] | None = None,
                dedupe: bool = True) -> DataFrame:
    return curated.quote_rows(_raw_quotes(spark, base), columns=columns, dedupe=dedupe)


def _alert_rows(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return curated.alert_rows(_raw_alerts(spark, base), columns=columns)


# Typed columns each view reads.
LATEST_INPUT = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "data_type"]
SUMMARY_INPUT = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "data_type"]
RECONCILE_INPUT = ["symbol", "timestamp", "close", "source", "data_type"]
ALERT_VIEW_INPUT = ["symbol", "alert_type", "current_price", "threshold", "timestamp"]


# Broker ---------------------------------------------------------------------

def topic_replay(spark: SparkSession, base: str) -> DataFrame:
    """Every quote and alert record once, in the broker layout."""
    return broker.topic_replay(_records(spark, base))


def envelope_decode(spark: SparkSession, base: str) -> DataFrame:
    """Broker records decoded into typed message fields with lineage."""
    return envelope.decode_envelope(_records(spark, base))


def envelope_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Broker records that cannot be decoded, with the reason."""
    return envelope.decode_with_rejects(_records(spark, base))[1]


def raw_zone_rejects_report(spark: SparkSession, base: str) -> DataFrame:
    """Records the landing quarantines, counted per topic, broker day and reason."""
    return envelope.reject_summary(envelope.decode_with_rejects(_records(spark, base))[1])


def producer_retry_report(spark: SparkSession, base: str) -> DataFrame:
    """Values the producer sent at several offsets."""
    return ingest.producer_retry_report(_records(spark, base))


def ingest_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Delivery-delay percentiles per topic and broker day."""
    return ingest.ingest_lag_quantiles(_records(spark, base))


# Raw zone -------------------------------------------------------------------

def raw_quote_day_scan(spark: SparkSession, base: str, day: dt.date = SCAN_DAY) -> DataFrame:
    """One arrival day of raw quotes as stored."""
    return ingest.raw_quote_day_scan(_raw_quotes(spark, base), day)


def event_time_parse(spark: SparkSession, base: str) -> DataFrame:
    """One event time per raw quote record."""
    return ingest.event_time_parse(_raw_quotes(spark, base))


def ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Landed records per kind and symbol."""
    return ingest.ingest_counts(_raw_quotes(spark, base), _raw_alerts(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Live quotes landed under a later day than their event day."""
    return ingest.late_arrivals(_raw_quotes(spark, base))


def consumer_lag_history(spark: SparkSession, base: str) -> DataFrame:
    """Arrived, landed and waiting records per broker partition and hour."""
    return ingest.consumer_lag_history(_raw_quotes(spark, base), _raw_alerts(spark, base))


def daily_symbol_count_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day: exact records and estimated distinct symbols."""
    return ingest.daily_symbol_count_estimate(_raw_quotes(spark, base))


def raw_quality_gate(spark: SparkSession, base: str, limit: float = quality.MAX_FAILED_SHARE) -> DataFrame:
    """Set failing quote records aside and say which arrival days are fit for analysis."""
    raw = _raw_quotes(spark, base)
    quality.failing_records(raw).write.parquet(f"{fresh_dir(spark, 'quality')}/quarantine")
    return quality.quality_report(raw, limit)


def raw_zone_compact(spark: SparkSession, base: str) -> DataFrame:
    """Write both raw zones anew with few large files per arrival day; report their rows before and after."""
    root, reports = fresh_dir(spark, "compacted"), []
    for kind, zone, raw in (("quotes", "stock-data", _raw_quotes(spark, base)), ("alerts", "alerts", _raw_alerts(spark, base))):
        quality.write_compacted(raw, f"{root}/{zone}")
        reports.append(quality.compaction_report(raw, tables.read_raw_zone(spark, f"{root}/{zone}", kind), zone))
    return reports[0].unionByName(reports[1])


def raw_file_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Parquet files of the raw zone with their sizes."""
    return files.raw_file_catalog(spark, base)


# Dashboard ------------------------------------------------------------------

def price_metrics(spark: SparkSession, base: str) -> DataFrame:
    """First and last price, change and direction per symbol."""
    return dashboard.price_metrics(_raw_quotes(spark, base))


def price_series(spark: SparkSession, base: str) -> DataFrame:
    """Time-ordered price series of every symbol."""
    return dashboard.price_series(_raw_quotes(spark, base))


def alert_feed(spark: SparkSession, base: str) -> DataFrame:
    """Landed alerts newest first with colour classes."""
    return dashboard.alert_feed(_raw_alerts(spark, base))


def symbol_rows(spark: SparkSession, base: str, symbol: str = DASHBOARD_SYMBOL) -> DataFrame:
    """All landed quote records of one symbol."""
    return dashboard.symbol_rows(_raw_quotes(spark, base), symbol)


def symbol_list(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct symbols of the raw quote zone."""
    return dashboard.symbol_list(_raw_quotes(spark, base))


def dashboard_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Write the dashboard's alert list, price series and symbol list; return its numbers per symbol."""
    quotes, alerts_ = _raw_quotes(spark, base), _raw_alerts(spark, base)
    root = fresh_dir(spark, "dashboard")
    dashboard.alert_feed(alerts_).write.parquet(f"{root}/alert_feed")
    dashboard.price_series(quotes).write.parquet(f"{root}/price_series")
    dashboard.symbol_list(quotes).write.parquet(f"{root}/symbol_list")
    dashboard.dashboard_snapshot(quotes, alerts_).write.parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def alert_price_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Write the series of alerted prices; return first and last price and change per symbol."""
    dashboard.alert_price_series(_raw_alerts(spark, base)).write.parquet(f"{fresh_dir(spark, 'dashboard')}/alert_series")
    return dashboard.alert_price_metrics(_raw_alerts(spark, base))


# Rules and alerts -----------------------------------------------------------

def price_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for landed quotes that break their symbol's rule."""
    return alerts.price_alerts(_raw_quotes(spark, base), _rules(spark, base))


def rule_breach_status(spark: SparkSession, base: str) -> DataFrame:
    """Each rule with its symbol's latest loaded price and breach status."""
    rules = _rules(spark, base)
    ruled_quotes = _quote_rows(spark, base, LATEST_INPUT, dedupe=False).join(
        alerts.rules_side(rules).select("symbol"), "symbol", "left_semi")
    return alerts.rule_breach_status(rules, views.latest_prices(ruled_quotes))


def daily_alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per ruled symbol and date: quotes and alerts raised."""
    return alerts.daily_alert_summary(_raw_quotes(spark, base), _rules(spark, base))


def breach_episodes(spark: SparkSession, base: str) -> DataFrame:
    """One row for each lasting breach of a rule."""
    return slices.breach_episodes(_raw_quotes(spark, base), _rules(spark, base))


def alert_outcomes(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Every loaded alert with the market price at its time and up to ``hours`` later."""
    alerts_ = _alert_rows(spark, base, ["symbol", "alert_type", "current_price", "timestamp"])
    return slices.alert_outcomes(alerts_, _quote_rows(spark, base, ["symbol", "timestamp", "close", "source"]), hours)


def alert_rule_audit(spark: SparkSession, base: str) -> DataFrame:
    """Landed alerts checked against the current rules."""
    return alerts.alert_rule_audit(_raw_alerts(spark, base), _rules(spark, base))


# Typed tables and views -----------------------------------------------------

def quote_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw quote zone into a typed quote table and return its rows."""
    root = fresh_dir(spark, "quote_load")
    curated.write_partitions(_quote_rows(spark, base), curated.table_location(root, curated.QUOTE_TABLE))
    return curated.read_curated(spark, root, curated.QUOTE_TABLE)


def alert_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw alert zone into a typed alert table and return its rows."""
    root = fresh_dir(spark, "alert_load")
    curated.write_partitions(_alert_rows(spark, base), curated.table_location(root, curated.ALERT_TABLE))
    return curated.read_curated(spark, root, curated.ALERT_TABLE)


def load_reject_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw records a load refuses, with reasons."""
    return curated.load_reject_report(_raw_quotes(spark, base), _raw_alerts(spark, base))


def curated_day_load(spark: SparkSession, base: str, day: dt.date = SCAN_DAY) -> DataFrame:
    """Load one arrival day into both typed tables and report per table."""
    return curated.load_day(spark, _raw_quotes(spark, base), _raw_alerts(spark, base), day,
                            fresh_dir(spark, "curated"))


def curated_range_backfill(spark: SparkSession, base: str, start: dt.date = BACKFILL_START,
                           end: dt.date = BACKFILL_END) -> DataFrame:
    """Load a range of arrival days into both typed tables and report per day."""
    return curated.backfill_range(spark, _raw_quotes(spark, base), _raw_alerts(spark, base),
                                  start, end, fresh_dir(spark, "curated"))


def curated_quote_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the raw quote zone into a typed quote table by broker position."""
    path = curated.table_location(fresh_dir(spark, "merge"), curated.QUOTE_TABLE)
    return curated.merge_quotes(spark, path, _raw_quotes(spark, base))


def curated_alert_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the raw alert zone into a typed alert table by broker position."""
    path = curated.table_location(fresh_dir(spark, "merge"), curated.ALERT_TABLE)
    return curated.merge_alerts(spark, path, _raw_alerts(spark, base))


def latest_prices(spark: SparkSession, base: str) -> DataFrame:
    """Newest loaded quote per symbol."""
    return views.latest_prices(_quote_rows(spark, base, LATEST_INPUT, dedupe=False))


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily open/high/low/close, volume, count and change per symbol."""
    return views.daily_summary(_quote_rows(spark, base, SUMMARY_INPUT))


def daily_summary_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the daily summary as it stood after each arrival day, and return all versions."""
    path = fresh_dir(spark, "summary_history")
    history.summary_versions(_quote_rows(spark, base, [*SUMMARY_INPUT, "year", "month", "day"])).write.parquet(path)
    return spark.read.parquet(path)


def closing_price_book(spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One closing price per symbol and calendar day; by default over the arrival days of the raw zone."""
    arrival = F.make_date("year", "month", "day")
    first, last = _raw_quotes(spark, base).agg(F.min(arrival), F.max(arrival)).first()
    quotes = _quote_rows(spark, base, ["symbol", "timestamp", "close", "source"], dedupe=False)
    return history.closing_prices(quotes, start or first, end or last)


def recent_alerts(spark: SparkSession, base: str, as_of: dt.datetime = ALERTS_AS_OF,
                  days: int = ALERT_DAYS) -> DataFrame:
    """Loaded alerts of the last days before ``as_of``."""
    return views.recent_alerts(_alert_rows(spark, base, ALERT_VIEW_INPUT), as_of, days)


def quote_pct_change(spark: SparkSession, base: str) -> DataFrame:
    """Rounded change of close against open for every loaded quote."""
    return views.quote_pct_change(_quote_rows(spark, base, ["open", "close"]))


def top_daily_movers(spark: SparkSession, base: str, k: int = TOP_MOVERS) -> DataFrame:
    """Top daily gainers per trade date."""
    summary = views.daily_summary(_quote_rows(spark, base, SUMMARY_INPUT), ordered=False)
    return views.top_daily_movers(summary, k)


def quote_gap_report(spark: SparkSession, base: str, start: dt.date = GAP_START,
                     end: dt.date = GAP_END) -> DataFrame:
    """Days on which a ruled symbol has no loaded quote."""
    quotes = _quote_rows(spark, base, ["symbol", "timestamp", "data_type"], dedupe=False)
    return views.quote_gap_report(quotes, _rules(spark, base), start, end)


def bar_quote_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Daily bar closes against the day's live close range."""
    return views.bar_quote_reconcile(_quote_rows(spark, base, RECONCILE_INPUT))


# Provider responses ---------------------------------------------------------

def full_quote_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Full-quote responses as quote records."""
    return polls.full_quote_normalize(_polls(spark, base))


def price_quote_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Bare-price responses as close-only quote records."""
    return polls.price_quote_normalize(_polls(spark, base))


def provider_failover(spark: SparkSession, base: str) -> DataFrame:
    """One quote record per poll with fixed-priority failover."""
    return polls.provider_failover(_polls(spark, base))


def watchlist_filter(spark: SparkSession, base: str, watchlist: str = WATCHLIST) -> DataFrame:
    """Polls of watchlist symbols, matched exactly."""
    return polls.watchlist_filter(_polls(spark, base), watchlist)


def provider_fallback_share(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and day: polls served by each provider."""
    return polls.provider_fallback_share(_polls(spark, base))


def series_response_classify(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each bar-series response."""
    return series.series_response_classify(_responses(spark, base))


def daily_bar_explode(spark: SparkSession, base: str) -> DataFrame:
    """Typed daily bars of usable responses."""
    return series.daily_bar_explode(_responses(spark, base))


def last_n_bars(spark: SparkSession, base: str, n: int = LAST_BARS) -> DataFrame:
    """The newest daily bars of each usable response."""
    return series.last_n_bars(_responses(spark, base), n)


def latest_intraday_bar(spark: SparkSession, base: str) -> DataFrame:
    """Newest one-minute bar of each usable intraday response."""
    return series.latest_intraday_bar(_responses(spark, base))


def series_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Outcome counts per symbol and series kind."""
    return series.series_health_report(_responses(spark, base))


def bar_history_build(spark: SparkSession, base: str) -> DataFrame:
    """Write the consolidated daily bar history of all symbols and return it."""
    path = fresh_dir(spark, "bar_history")
    series.bar_history(_responses(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trend_crossings(spark: SparkSession, base: str, short: int = 5, long: int = 20) -> DataFrame:
    """Dates on which a symbol's short moving average crosses its long one."""
    return trends.trend_crossings(series.bar_history(_responses(spark, base)), short, long)


def market_risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Volatility, worst fall and market correlation per symbol, from a written bar history."""
    return trends.market_risk(bar_history_build(spark, base))


def correlated_symbols(spark: SparkSession, base: str, k: int = 5, min_days: int = 20) -> DataFrame:
    """Each symbol's closest partners by daily returns, from a written bar history."""
    return correlation.correlated_symbols(bar_history_build(spark, base), k, min_days)


def warehouse_market_report(spark: SparkSession, base: str, as_of: dt.datetime = ALERTS_AS_OF) -> DataFrame:
    """Load both typed tables, put the three views over them and answer a report per symbol in SQL.

    Each raw zone has a database of its own, whose tables are created on the first run and found again later.
    """
    database = f"market_{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}"
    root = fresh_dir(spark, "warehouse")  # only used by a first run
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    curated.register_tables(spark, root, database)
    for table, rows in ((curated.QUOTE_TABLE, _quote_rows(spark, base)), (curated.ALERT_TABLE, _alert_rows(spark, base))):
        curated.load_registered(spark, database, table, rows).createOrReplaceTempView(table)
    views.register_views(spark, spark.table(curated.QUOTE_TABLE), spark.table(curated.ALERT_TABLE), as_of, ALERT_DAYS)
    return spark.sql(views.MARKET_REPORT)


# Publishing -----------------------------------------------------------------

def live_quote_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish each poll's quote and alert messages; return the messages."""
    messages = publish.quote_messages(_polls(spark, base), _rules(spark, base))
    sink = f"{fresh_dir(spark, 'published')}/topics"
    publish.publish(messages, sink, lineage=("poll_id",))
    return spark.read.parquet(sink).selectExpr(
        "poll_id", "topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")


def daily_history_publish(spark: SparkSession, base: str,
                          processed_at: dt.datetime | None = None) -> DataFrame:
    """Publish the seven newest daily bars of each usable response; return the messages."""
    clock = processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    messages = publish.bar_messages(_responses(spark, base), clock)
    fields = ("request_id", "symbol", "date", "open", "high", "low", "close", "volume",
              "processed_at", "source", "data_type")
    sink = f"{fresh_dir(spark, 'published')}/topics"
    publish.publish(messages, sink, lineage=fields)
    return spark.read.parquet(sink).select(
        "request_id", "topic", F.col("key").cast("string").alias("key"), *fields[1:])


def quote_feed(spark: SparkSession, base: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Live and historical quote messages as the one feed that consumers of the quote topic read."""
    live = publish.quote_messages(_polls(spark, base), _rules(spark, base)).where(F.col("topic") == schemas.QUOTES_TOPIC)
    clock = processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    history = publish.bar_messages(_responses(spark, base), clock)
    return publish.merge_feeds(live, history.select("request_id", "topic", "key", "value"))
