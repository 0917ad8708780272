"""Joins and runs in time order that split long histories into time slices.

A busy symbol can hold a large share of all records. Its records are dealt by
symbol and time slice, so many tasks share them; what a slice must know of the
ones before it is a single row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import numbers, times
from tickline.operators.alerts import alert_threshold, alert_type, rules_side
from tickline.schemas import RAW_KEY
from tickline.sources.tables import distinct_records

SLICE = "HOUR"  # any unit of date_trunc
_BEFORE = (Window.unboundedPreceding, -1)


def _slice(time: str) -> Column:
    return F.date_trunc(SLICE, F.col(time).cast("timestamp"))


def latest_at(probes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each row of ``probes`` with its ``quote``: the newest of its symbol at or before its ``at``, or null.

    ``probes`` has ``symbol``, ``at`` and ``probe`` (anything); ``quotes`` has ``symbol`` and a struct ``quote`` whose
    first field is its time and whose next fields break ties.
    """
    kind = probes.schema["probe"].dataType
    events = quotes.select("symbol", F.col("quote")[quotes.schema["quote"].dataType[0].name].alias("at"), "quote",
                           F.lit(None).cast(kind).alias("probe"), F.lit(0).alias("order")) \
        .unionByName(probes.select("symbol", "at", F.lit(None).cast(quotes.schema["quote"].dataType).alias("quote"), "probe", F.lit(1).alias("order"))) \
        .withColumn("slice", _slice("at"))
    within = Window.partitionBy("symbol", "slice").orderBy("at", "order", "quote").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each slice: the newest quote of the slices before it.
    carried = events.groupBy("symbol", "slice").agg(F.max("quote").alias("newest")).select(
        "symbol", "slice", F.last("newest", ignorenulls=True).over(Window.partitionBy("symbol").orderBy("slice").rowsBetween(*_BEFORE)).alias("carried"))
    found = events.withColumn("held", F.last("quote", ignorenulls=True).over(within)).where(F.col("order") == 1)
    return found.join(carried, ["symbol", "slice"], "left").select("probe", F.coalesce("held", "carried").alias("quote"))


def alert_outcomes(alerts: DataFrame, quotes: DataFrame, hours: int = 24) -> DataFrame:
    """Each loaded alert with the price when it fired and the last one up to ``hours`` later, and what came of it.

    Live quotes count, not daily bars. The later price continues, reverts or leaves unchanged the move that raised the alert.
    """
    live = quotes.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & numbers.is_number(F.col("close"))
                        & ~F.col("source").eqNullSafe("alpha_vantage_historical"))
    priced = live.select("symbol", F.struct("timestamp", "kafka_partition", "kafka_offset", "close").alias("quote"))
    columns = [*RAW_KEY, "symbol", "alert_type", "current_price", "timestamp"]
    whole = alerts.select(F.struct(*columns).alias("alert"))
    fired = F.col("alert.timestamp")
    probes = whole.select("alert.symbol", F.explode(F.array(
        F.struct(F.lit(False).alias("later"), fired.alias("at")),
        F.struct(F.lit(True).alias("later"), F.timestamp_add("HOUR", F.lit(hours), fired).alias("at")))).alias("p"), "alert") \
        .select("symbol", "p.at", F.struct("p.later", "alert").alias("probe"))
    found = latest_at(probes.where(F.col("symbol").isNotNull() & F.col("at").isNotNull()), priced)
    later = F.col("probe.later")
    prices = found.groupBy(F.col("probe.alert").alias("alert")).agg(
        F.max(F.when(~later, F.col("quote.close"))).alias("quoted_price"),
        F.max(F.when(later & (F.col("quote.timestamp") > F.col("probe.alert.timestamp")), F.col("quote.close"))).alias("later_price"))
    unplaced = whole.where(F.col("alert.symbol").isNull() | fired.isNull()) \
        .select("alert", F.lit(None).cast("double").alias("quoted_price"), F.lit(None).cast("double").alias("later_price"))
    rows = prices.unionByName(unplaced).select("alert.*", "quoted_price", "later_price")
    price, after, high = F.col("current_price"), F.col("later_price"), F.col("alert_type") == "HIGH_PRICE"
    known = after.isNotNull() & numbers.is_number(price) & F.col("alert_type").isin("HIGH_PRICE", "LOW_PRICE")
    outcome = (F.when(~F.coalesce(known, F.lit(False)), "unknown").when(after == price, "unchanged")
               .when((after > price) == high, "continued").otherwise("reverted"))
    return rows.withColumn("outcome", outcome)


def breach_episodes(raw_quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Runs of neighbouring quotes of a symbol that break the same bound, one row for each.

    A quote within the bounds, or beyond the other one, ends a run. ``ongoing``
    marks a run that no later quote has ended. Runs are found in each time slice;
    only those at its borders are compared with the neighbouring slices.
    """
    columns = [*RAW_KEY, "symbol", "close", "timestamp"]
    quotes = distinct_records(raw_quotes.select(*columns).where(numbers.is_number(F.col("close"))).join(rules_side(rules), "symbol"))
    marked = quotes.select("symbol", "close", "rule_low", "rule_high", alert_type(F.col("close"), F.col("rule_low"), F.col("rule_high")).alias("kind"),
                           F.struct(times.quote_time(F.col("timestamp")).alias("at"), "kafka_partition", "kafka_offset").alias("place")) \
        .where(F.col("place.at").isNotNull()).withColumn("slice", F.date_trunc(SLICE, F.col("place.at").cast("timestamp")))
    within = Window.partitionBy("symbol", "slice").orderBy("place")
    starts = F.row_number().over(within).eqNullSafe(1) | ~F.col("kind").eqNullSafe(F.lag("kind").over(within))
    runs = marked.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("symbol", "slice", "run", "kind").agg(
            F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("quotes"), F.min("close").alias("low"),
            F.max("close").alias("high"), F.first("rule_low").alias("rule_low"), F.first("rule_high").alias("rule_high"))
    last_run = F.max("run").over(Window.partitionBy("symbol", "slice"))
    runs = runs.withColumn("at_end", F.col("run") == last_run).withColumn("inner", (F.col("run") > 1) & ~F.col("at_end"))
    # At most two runs of each slice: a first run may continue the last one of the slice before.
    in_order = Window.partitionBy("symbol").orderBy("first")
    goes_on = (F.col("run") == 1) & F.col("kind").eqNullSafe(F.lag("kind").over(in_order)) & F.lag("kind").over(in_order).isNotNull()
    joined = runs.where(~F.col("inner")).withColumn("starts", F.when(goes_on, 0).otherwise(1)) \
        .withColumn("ongoing", F.lead("first").over(in_order).isNull()) \
        .withColumn("episode", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("symbol", "episode", "kind", "rule_low", "rule_high").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("quotes").alias("quotes"), F.min("low").alias("low"),
            F.max("high").alias("high"), F.bool_or("ongoing").alias("ongoing"))
    episodes = joined.drop("episode").unionByName(runs.where("inner").select(
        "symbol", "kind", "rule_low", "rule_high", "first", "last", "quotes", "low", "high", F.lit(False).alias("ongoing")))
    kind = F.col("kind")
    return episodes.where(kind.isNotNull()).select(
        "symbol", kind.alias("alert_type"), alert_threshold(kind, F.col("rule_low"), F.col("rule_high")).alias("threshold"),
        F.col("first.at").alias("started_at"), F.col("last.at").alias("ended_at"), "quotes",
        F.when(kind == "HIGH_PRICE", F.col("high")).otherwise(F.col("low")).alias("extreme_price"), "ongoing",
        F.col("first.kafka_partition").alias("kafka_partition"), F.col("first.kafka_offset").alias("kafka_offset"))
