"""Analytics over the typed quote and alert tables.

The first three are the pipeline's SQL views (``latest_stock_prices``,
``daily_stock_summary``, ``recent_alerts``); :func:`register_views` exposes them
to ``spark.sql``. Per-symbol choices use ``max_by`` aggregates rather than a
ranking window: aggregates pre-combine rows on every executor before the
shuffle, so one symbol holding a large share of the rows never lands whole in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline import schemas
from tickline.functions import numbers
from tickline.operators.alerts import rules_side

LIVE_DATA_TYPE = "stock-data"
HISTORICAL_SOURCE = schemas.SOURCE_DAILY_BARS

LATEST_COLUMNS = ["symbol", "timestamp", "current_price", "open", "high", "low", "volume",
                  "daily_change_pct"]
SUMMARY_COLUMNS = ["symbol", "trade_date", "day_open", "day_high", "day_low", "day_close",
                   "total_volume", "data_points", "daily_change_pct"]


def stock_rows(quotes: DataFrame) -> DataFrame:
    """Typed quote rows tagged ``stock-data`` (live and daily rows alike)."""
    return quotes.where(F.col("data_type") == LIVE_DATA_TYPE)


def latest_key():
    """Newest first: latest timestamp (nulls last), then partition, then offset."""
    return F.struct(F.col("timestamp").isNotNull().alias("has_time"), F.col("timestamp"),
                    F.col("kafka_partition"), F.col("kafka_offset"))


def latest_prices(quotes: DataFrame) -> DataFrame:
    """The newest ``stock-data`` row per symbol with its change against its own open."""
    row = F.struct("timestamp", "close", "open", "high", "low", "volume")
    return (stock_rows(quotes)
            .groupBy("symbol").agg(F.max_by(row, latest_key()).alias("r"))
            .select("symbol", "r.timestamp", F.col("r.close").alias("current_price"),
                    "r.open", "r.high", "r.low", "r.volume",
                    numbers.pct_change(F.col("r.close"), F.col("r.open")).alias("daily_change_pct")))


def daily_summary_aggregates():
    """Aggregates of a symbol's day. Open is the minimum open and close the maximum close."""
    return [F.min("open").alias("day_open"), F.max("high").alias("day_high"),
            F.min("low").alias("day_low"), F.max("close").alias("day_close"),
            F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("data_points")]


def daily_summary(quotes: DataFrame, ordered: bool = True) -> DataFrame:
    """Per symbol and trade date: day open/high/low/close, volume, count and change.

    Spark's min and max skip nulls and order NaN above every number.
    """
    out = (stock_rows(quotes)
           .groupBy("symbol", F.to_date("timestamp").alias("trade_date"))
           .agg(*daily_summary_aggregates())
           .withColumn("daily_change_pct", numbers.pct_change(F.col("day_close"), F.col("day_open"))))
    return out.orderBy(F.col("symbol").asc_nulls_first(), F.col("trade_date").desc()) if ordered else out


def summary_with_alerts(quotes: DataFrame, alerts: DataFrame) -> DataFrame:
    """The daily summary with ``alerts``, the number of loaded alerts of the same symbol on that date."""
    raised = (alerts.groupBy("symbol", F.to_date("timestamp").alias("trade_date"))
              .agg(F.count(F.lit(1)).alias("alerts")))
    return (daily_summary(quotes, ordered=False).join(raised, ["symbol", "trade_date"], "left")
            .withColumn("alerts", F.coalesce("alerts", F.lit(0).cast("bigint"))))


def recent_alerts(alerts: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Alerts at or after ``as_of - days``, newest first, with their threshold deviation.

    There is no upper bound: alerts later than ``as_of`` stay.
    """
    since = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(days))
    ties = [c for c in ("kafka_topic", "kafka_partition", "kafka_offset") if c in alerts.columns]
    # Broker position breaks ties so that many alerts sharing one time still
    # spread over the ranges of the sort.
    return (alerts.where(F.col("timestamp") >= since)
            .orderBy(F.col("timestamp").desc(), *ties)
            .select("symbol", "alert_type", "current_price", "threshold", "timestamp",
                    numbers.pct_change(F.col("current_price"), F.col("threshold"))
                    .alias("threshold_deviation_pct")))


def quote_pct_change(quotes: DataFrame) -> DataFrame:
    """Change of close against open for every typed quote, rounded to two places."""
    return quotes.select("kafka_topic", "kafka_partition", "kafka_offset",
                         numbers.pct_change(F.col("close"), F.col("open")).alias("pct"))


def top_daily_movers(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per trade date, the ``k`` symbols with the largest daily percent gains.

    Ties go to the smaller symbol. The rank filter plans as a window group
    limit, which keeps only the top ``k`` per date on each executor before the
    shuffle.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    w = Window.partitionBy("trade_date").orderBy(F.col("daily_change_pct").desc(),
                                                 F.col("symbol").asc())
    return (summary.where(F.col("trade_date").isNotNull() & F.col("daily_change_pct").isNotNull()
                          & ~F.isnan("daily_change_pct"))
            .select("trade_date", "symbol", "daily_change_pct")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("trade_date", "rank", "symbol", "daily_change_pct"))


def quote_gap_report(quotes: DataFrame, rules: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days in ``start..end`` on which a ruled symbol has no ``stock-data`` quote.

    The calendar is generated per rule with ``sequence`` (no join); quotes are
    first cut to ruled symbols by a broadcast semi-join, so the anti-join's
    right side is bounded by rules x days.
    """
    if start > end:
        return rules.sparkSession.createDataFrame([], "symbol STRING, day DATE")
    calendar = rules.select("symbol", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    present = (stock_rows(quotes)
               .join(rules_side(rules).select("symbol"), "symbol", "left_semi")
               .select("symbol", F.to_date("timestamp").alias("day"))
               .where(F.col("day").between(F.lit(start), F.lit(end)))
               .distinct())
    return calendar.join(present, ["symbol", "day"], "left_anti")


def bar_quote_reconcile(quotes: DataFrame) -> DataFrame:
    """Each daily bar's close against the range of live closes on the same date.

    One aggregation per (symbol, date) computes both sides: the bar close of
    the highest broker position among daily rows, and the live count, low and
    high (skipping null and NaN closes).
    """
    daily = F.col("source") == HISTORICAL_SOURCE
    live = ~F.coalesce(daily, F.lit(False))
    close_ok = F.col("close").isNotNull() & ~F.isnan("close")
    bar_key = F.when(daily, F.struct("kafka_partition", "kafka_offset"))
    agg = (stock_rows(quotes)
           .groupBy("symbol", F.to_date("timestamp").alias("date"))
           .agg(F.count_if(daily).alias("daily_rows"),
                F.max_by(F.col("close"), bar_key).alias("bar_close"),
                F.count_if(live).alias("live_points"),
                F.min(F.when(live & close_ok, F.col("close"))).alias("live_low"),
                F.max(F.when(live & close_ok, F.col("close"))).alias("live_high")))
    inside = (F.col("bar_close") >= F.col("live_low")) & (F.col("bar_close") <= F.col("live_high"))
    # A bar without a symbol or date matches no live quote, as in an equi-join.
    return (agg.where((F.col("daily_rows") > 0) & (F.col("live_points") > 0)
                      & F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .select("symbol", "date", "bar_close", "live_points", "live_low", "live_high",
                    inside.alias("inside")))


VIEW_NAMES = {"latest": "latest_stock_prices", "summary": "daily_stock_summary",
              "alerts": "recent_alerts"}


def register_views(spark: SparkSession, quotes: DataFrame, alerts: DataFrame,
                   as_of: dt.datetime | None = None, days: int = 7) -> None:
    """Expose the three views to ``spark.sql`` under their fixed names."""
    latest_prices(quotes).createOrReplaceTempView(VIEW_NAMES["latest"])
    daily_summary(quotes).createOrReplaceTempView(VIEW_NAMES["summary"])
    recent_alerts(alerts, as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), days) \
        .createOrReplaceTempView(VIEW_NAMES["alerts"])


# Per symbol of the latest prices: its day's summary and its recent alerts.
MARKET_REPORT = """
SELECT l.symbol, l.timestamp, l.current_price, d.trade_date, d.day_high, d.day_low, d.total_volume,
       d.data_points, coalesce(a.alert_count, 0) AS alert_count, a.last_alert_at
FROM latest_stock_prices l
LEFT JOIN daily_stock_summary d ON l.symbol <=> d.symbol AND CAST(l.timestamp AS DATE) <=> d.trade_date
LEFT JOIN (SELECT symbol, count(*) AS alert_count, max(timestamp) AS last_alert_at
           FROM recent_alerts GROUP BY symbol) a ON l.symbol <=> a.symbol
"""
