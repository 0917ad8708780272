"""Price-threshold rules: alerts, rule status, per-day alert counts and audits.

Rules are a small dimension table (symbol, low, high). Joins against it use a
checked broadcast, so the large quote side is never shuffled for them and a hot
symbol cannot skew a join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions import times
from tickline.plans.sizing import broadcast_if_small
from tickline.sources.tables import distinct_records


def rules_side(rules: DataFrame) -> DataFrame:
    """Rules with bounds renamed so they never clash with quote columns."""
    return broadcast_if_small(rules.select("symbol", F.col("low").alias("rule_low"),
                                           F.col("high").alias("rule_high")))


def alert_type(close: Column, low: Column, high: Column) -> Column:
    """'HIGH_PRICE' above the high bound, else 'LOW_PRICE' below the low bound.

    Bounds are strict. A null bound, a null close or a NaN close never fires
    (Spark orders NaN above every number, so it is excluded explicitly).
    """
    valid = close.isNotNull() & ~F.isnan(close)
    return (F.when(valid & (close > high), "HIGH_PRICE")
            .when(valid & (close < low), "LOW_PRICE"))


def alert_threshold(kind: Column, low: Column, high: Column) -> Column:
    return F.when(kind == "HIGH_PRICE", high).when(kind == "LOW_PRICE", low)


def price_alerts(raw_quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """An alert for every landed quote whose close breaks its symbol's rule.

    Every breaching record fires, not only crossings; historical rows count
    like live ones. The alert time is the quote's ``processed_at``.
    """
    quotes = raw_quotes.select(
        "kafka_topic", "kafka_partition", "kafka_offset", "symbol", "close", "processed_at")
    kind = alert_type(F.col("close"), F.col("rule_low"), F.col("rule_high"))
    # The broadcast join drops unruled symbols before the deduplication shuffle.
    return (distinct_records(quotes.join(rules_side(rules), "symbol"))
            .withColumn("alert_type", kind)
            .where(F.col("alert_type").isNotNull())
            .select("kafka_topic", "kafka_partition", "kafka_offset", "symbol", "alert_type",
                    F.col("close").alias("current_price"),
                    alert_threshold(F.col("alert_type"), F.col("rule_low"), F.col("rule_high"))
                    .alias("threshold"),
                    times.iso_time(F.col("processed_at")).alias("timestamp")))


def rule_breach_status(rules: DataFrame, latest: DataFrame) -> DataFrame:
    """Each rule with its symbol's latest price and whether that price breaks it.

    ``latest`` is the latest-price table (one row per symbol); restrict it to
    ruled symbols before calling to avoid computing prices nobody asks for.
    """
    present = latest.select("symbol", "timestamp", "current_price", F.lit(True).alias("_present"))
    joined = rules.join(present, "symbol", "left")
    kind = alert_type(F.col("current_price"), F.col("low"), F.col("high"))
    status = F.when(F.col("_present").isNull(), "no_data").otherwise(F.coalesce(kind, F.lit("none")))
    return joined.select("symbol", "low", "high", "timestamp", "current_price", status.alias("status"))


def daily_alert_summary(raw_quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ruled symbol and event date: quotes, high and low alerts, and their share."""
    quotes = raw_quotes.select(
        "kafka_topic", "kafka_partition", "kafka_offset", "symbol", "close", "timestamp", "date")
    kind = alert_type(F.col("close"), F.col("rule_low"), F.col("rule_high"))
    return (distinct_records(quotes.join(rules_side(rules), "symbol"))
            .withColumn("event_time", times.event_time(F.col("timestamp"), F.col("date")))
            .where(F.col("event_time").isNotNull())
            .withColumn("kind", kind)
            .groupBy("symbol", F.to_date("event_time").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count_if(F.col("kind") == "HIGH_PRICE").alias("high_alerts"),
                 F.count_if(F.col("kind") == "LOW_PRICE").alias("low_alerts"))
            .withColumn("alert_share",
                        (F.col("high_alerts") + F.col("low_alerts")) / F.col("quotes")))


def alert_rule_audit(raw_alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Check each landed alert against the current rules and give a verdict.

    Verdicts, first that holds: no_rule, other_type, bound_mismatch,
    not_breached, consistent.
    """
    alerts = distinct_records(raw_alerts.select(
        "kafka_topic", "kafka_partition", "kafka_offset", "symbol", "alert_type",
        "current_price", "threshold"))
    ruled = rules_side(rules).withColumn("has_rule", F.lit(True))
    j = alerts.join(ruled, "symbol", "left")
    at, price = F.col("alert_type"), F.col("current_price")
    bound = alert_threshold(at, F.col("rule_low"), F.col("rule_high"))
    price_ok = price.isNotNull() & ~F.isnan(price)
    breached = (F.when(at == "HIGH_PRICE", price_ok & (price > F.col("rule_bound")))
                .otherwise(price_ok & (price < F.col("rule_bound"))))
    verdict = (F.when(F.col("has_rule").isNull(), "no_rule")
               .when(~F.coalesce(at.isin("HIGH_PRICE", "LOW_PRICE"), F.lit(False)), "other_type")
               .when(F.col("threshold").isNull() | F.col("rule_bound").isNull()
                     | (F.col("threshold") != F.col("rule_bound")), "bound_mismatch")
               .when(~F.coalesce(breached, F.lit(False)), "not_breached")
               .otherwise("consistent"))
    return (j.withColumn("rule_bound", bound)
            .select("kafka_topic", "kafka_partition", "kafka_offset", "symbol", "alert_type",
                    "current_price", "threshold", "rule_bound", verdict.alias("verdict")))
