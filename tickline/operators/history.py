"""Quotes over time: the daily summary as it stood after each arrival day, and one closing price a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import numbers
from tickline.operators.views import HISTORICAL_SOURCE, SUMMARY_COLUMNS, daily_summary_aggregates, stock_rows

PRICES = ["day_open", "day_high", "day_low", "day_close"]


def summary_versions(quotes: DataFrame) -> DataFrame:
    """The daily summary of each symbol and trade date after every arrival day that added to it.

    A version holds from its ``arrival_date`` until ``valid_until``, the next one's. Quotes are first
    summed up by arrival day, so that only one row a day is put in order for each group.
    """
    group = ["symbol", "trade_date"]
    days = (stock_rows(quotes)
            .groupBy("symbol", F.to_date("timestamp").alias("trade_date"), F.make_date("year", "month", "day").alias("arrival_date"))
            .agg(*daily_summary_aggregates()))
    in_order = Window.partitionBy(*group).orderBy("arrival_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    versions = days.select(
        *group, "arrival_date", F.min("day_open").over(so_far).alias("day_open"), F.max("day_high").over(so_far).alias("day_high"),
        F.min("day_low").over(so_far).alias("day_low"), F.max("day_close").over(so_far).alias("day_close"),
        F.sum("total_volume").over(so_far).alias("total_volume"), F.sum("data_points").over(so_far).alias("data_points"),
        F.col("data_points").alias("new_points"))
    prices = F.struct(*PRICES)
    changed = F.lag(prices).over(in_order).isNotNull() & ~prices.eqNullSafe(F.lag(prices).over(in_order))
    return versions.withColumn("daily_change_pct", numbers.pct_change(F.col("day_close"), F.col("day_open"))) \
        .withColumns({"prices_changed": changed, "valid_until": F.lead("arrival_date").over(in_order)}) \
        .select(*group, "arrival_date", *SUMMARY_COLUMNS[2:], "new_points", "prices_changed", "valid_until")


def closing_prices(quotes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One closing price for each symbol and calendar day from ``start`` to ``end``.

    A day's price is its daily bar's close, else that of its last live quote; a day without either
    keeps the price of the latest day before. A symbol begins with its first price.
    """
    close, place = F.col("close"), ("kafka_partition", "kafka_offset")
    is_bar = F.col("source").eqNullSafe(HISTORICAL_SOURCE)
    sound = F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & (close > 0) & (close < float("inf"))
    priced = quotes.where(sound).groupBy("symbol", F.to_date("timestamp").alias("priced_on")).agg(
        F.max_by("close", F.when(is_bar, F.struct(*place))).alias("bar"),
        F.max_by("close", F.when(~is_bar, F.struct("timestamp", *place))).alias("live"))
    # One row for each symbol and day with a price, which holds until the day before the next.
    after = F.lead("priced_on").over(Window.partitionBy("symbol").orderBy("priced_on"))
    first = F.greatest("priced_on", F.lit(start))
    last = F.least(F.date_sub("after", 1), F.lit(end))
    return priced.withColumn("after", after).withColumns({"first": first, "last": last}).where("first <= last").select(
        "symbol", F.explode(F.sequence("first", "last")).alias("day"), F.coalesce("bar", "live").alias("close"), "priced_on",
        F.when(F.col("bar").isNotNull(), "bar").otherwise("live").alias("origin"))
