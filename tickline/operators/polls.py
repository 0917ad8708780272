"""Normalising captured provider responses into quote records, with failover.

Each poll row holds both providers' answers: the full-quote provider
(``primary_*``) and the bare-price provider (``fallback_*``). Everything here is
a per-row projection (no shuffle), and each body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline import schemas
from tickline.functions import jsontext, numbers
from tickline.operators.select import select_where

QUOTE_COLUMNS = ["poll_id", "symbol", "timestamp", "open", "high", "low", "close", "volume", "source"]

FULL_QUOTE_FIELDS = "o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE"
PRICE_FIELDS = "price STRING, price DOUBLE"


def _records(polls: DataFrame) -> DataFrame:
    """Per poll: the primary record (or null) and the fallback record (or null)."""
    parsed = polls.select(
        "poll_id", "symbol", F.col("polled_at").alias("timestamp"),
        F.coalesce((F.col("primary_status") == 200) & jsontext.is_json_object(F.col("primary_body")),
                   F.lit(False)).alias("primary_ok"),
        jsontext.fields(F.col("primary_body"), FULL_QUOTE_FIELDS).alias("q"),
        F.coalesce((F.col("fallback_status") == 200) & jsontext.is_json_object(F.col("fallback_body")),
                   F.lit(False)).alias("fallback_ok"),
        jsontext.fields(F.col("fallback_body"), PRICE_FIELDS).alias("p"))
    q = F.col("q")
    primary = F.when(F.col("primary_ok") & q["c"].isNotNull(), F.struct(
        q["o"].alias("open"), q["h"].alias("high"), q["l"].alias("low"), q["c"].alias("close"),
        numbers.truncated(q["v"]).alias("volume"), F.lit(schemas.SOURCE_FULL_QUOTE).alias("source")))
    # A JSON number counts when finite; text must read in full as a decimal number.
    number = F.col("p.price_number")
    price = F.when(number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf")), number) \
        .otherwise(numbers.decimal_text(F.col("p.price")))
    null_double = F.lit(None).cast("double")
    fallback = F.when(F.col("fallback_ok") & price.isNotNull(), F.struct(
        null_double.alias("open"), null_double.alias("high"), null_double.alias("low"),
        price.alias("close"), F.lit(None).cast("bigint").alias("volume"),
        F.lit(schemas.SOURCE_PRICE).alias("source")))
    return parsed.select("poll_id", "symbol", "timestamp", primary.alias("primary"),
                         fallback.alias("fallback"))


def _emit(records: DataFrame, record: Column) -> DataFrame:
    cols = [F.col("poll_id"), F.col("symbol"), F.col("timestamp")]
    fields = [record[c].alias(c) for c in ("open", "high", "low", "close", "volume", "source")]
    return select_where(records, record.isNotNull(), *cols, *fields)


def full_quote_normalize(polls: DataFrame) -> DataFrame:
    """Status-200 full quotes with a numeric close (zero passes) as quote records."""
    return _emit(_records(polls), F.col("primary"))


def price_quote_normalize(polls: DataFrame) -> DataFrame:
    """Status-200 bare prices that read as decimal numbers as close-only records."""
    return _emit(_records(polls), F.col("fallback"))


def provider_failover(polls: DataFrame) -> DataFrame:
    """Per poll, the primary record if usable, else the fallback record, else nothing.

    The chosen record is taken whole; fields are never mixed between providers.
    """
    return _emit(_records(polls), F.coalesce(F.col("primary"), F.col("fallback")))


def watchlist_filter(polls: DataFrame, watchlist: str) -> DataFrame:
    """Polls whose symbol equals a comma-separated watchlist entry exactly.

    No trimming and no case folding; an empty watchlist keeps nothing.
    """
    entries = sorted(set(watchlist.split(","))) if watchlist else []
    keep = F.col("symbol").isin(*entries) if entries else F.lit(False)
    return polls.where(keep).select("poll_id", "symbol", "polled_at")


def watchlist_join(polls: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Polls whose symbol appears in a watchlist table (column ``symbol``), matched exactly.

    A left-semi join: each poll is kept once however often its symbol is listed.
    """
    return polls.join(watchlist.select("symbol"), "symbol", "left_semi") \
        .select("poll_id", "symbol", "polled_at")


def provider_fallback_share(polls: DataFrame) -> DataFrame:
    """Per symbol and poll day: polls served by each provider and polls left unserved.

    One hash aggregation with map-side partial counts, so a hot symbol's rows are
    pre-aggregated on every executor before the shuffle.
    """
    served = (F.when(F.col("primary").isNotNull(), "primary")
              .when(F.col("fallback").isNotNull(), "fallback"))
    return (_records(polls).select("symbol", F.to_date("timestamp").alias("day"), served.alias("served"))
            .groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count_if(F.col("served") == "primary").alias("primary_served"),
                 F.count_if(F.col("served") == "fallback").alias("fallback_served"),
                 F.count_if(F.col("served").isNull()).alias("unserved"))
            .withColumn("fallback_share", F.col("fallback_served") / F.col("polls")))
