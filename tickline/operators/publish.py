"""Encoding quote, alert and bar messages and publishing them to topics.

A message row is ``(topic, key, value)``: the key is the symbol's UTF-8 text
(null for an empty symbol) and the value a JSON object that keeps null fields.
:func:`publish` writes such rows to Kafka when given broker options, otherwise
to Parquet in the broker's record layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline import schemas
from tickline.functions import jsontext, times
from tickline.operators import polls, series
from tickline.operators.alerts import alert_threshold, alert_type, rules_side

HISTORICAL_SOURCE = schemas.SOURCE_DAILY_BARS
HISTORY_BARS = 7


def message_key(symbol: Column) -> Column:
    return F.nullif(symbol, F.lit(""))


def quote_messages(polls_df: DataFrame, rules) -> DataFrame:
    """Each poll's quote message and, when its close breaks the rule, one alert.

    Output: ``poll_id, topic, key, value`` with key and value as text. One pass:
    each poll's failover record is joined to its rule (a broadcast left join)
    and emits an array of its one or two messages. Polls are independent rows,
    so a failing poll produces no record and never stops the rest.
    """
    quotes = polls.provider_failover(polls_df).join(rules_side(rules), "symbol", "left")
    kind = alert_type(F.col("close"), F.col("rule_low"), F.col("rule_high"))
    key = message_key(F.col("symbol")).alias("key")
    quote_value = jsontext.encode(
        F.col("symbol"),
        F.timestamp_diff("SECOND", times.epoch(), F.col("timestamp")).alias("timestamp"),
        "open", "high", "low", "close", "volume",
        times.iso_text(F.col("timestamp")).alias("processed_at"), "source")
    alert_value = jsontext.encode(
        F.col("symbol"), kind.alias("alert_type"), F.col("close").alias("current_price"),
        alert_threshold(kind, F.col("rule_low"), F.col("rule_high")).alias("threshold"),
        times.iso_text(F.col("timestamp")).alias("timestamp"))
    quote_msg = F.struct(F.lit(schemas.QUOTES_TOPIC).alias("topic"), key, quote_value.alias("value"))
    alert_msg = F.when(kind.isNotNull(), F.struct(F.lit(schemas.ALERTS_TOPIC).alias("topic"), key,
                                                  alert_value.alias("value")))
    both = F.filter(F.array(quote_msg, alert_msg), lambda m: m.isNotNull())
    return quotes.select("poll_id", F.inline(both))


def bar_messages(responses: DataFrame, processed_at: dt.datetime, n: int = HISTORY_BARS) -> DataFrame:
    """Backfill messages: the ``n`` newest bars of each usable daily response.

    Output: request_id, topic, key, the message fields as columns, and ``value``,
    the encoded message. No alert is raised for these bars.
    """
    clock = F.lit(processed_at.isoformat(timespec="microseconds"
                                         if processed_at.microsecond else "seconds"))
    bars = series.last_n_bars(responses, n)
    fields = bars.select(
        "request_id", F.lit(schemas.QUOTES_TOPIC).alias("topic"),
        message_key(F.col("symbol")).alias("key"), "symbol",
        F.date_format("bar_date", "yyyy-MM-dd").alias("date"),
        "open", "high", "low", "close", "volume", clock.alias("processed_at"),
        F.lit(HISTORICAL_SOURCE).alias("source"), F.lit("daily").alias("data_type"))
    return fields.withColumn("value", jsontext.encode(
        "symbol", "date", "open", "high", "low", "close", "volume", "processed_at", "source",
        "data_type"))


def merge_feeds(live: DataFrame, history: DataFrame) -> DataFrame:
    """Live and historical quote messages in one frame with the union of their columns.

    Columns missing on one side are null there; duplicates are kept.
    """
    return live.unionByName(history, allowMissingColumns=True)


def as_records(messages: DataFrame) -> DataFrame:
    """``(topic, key, value)`` rows in the broker's record layout, each at a position of its own.

    The partition is the writing task and the offset the row's number in it, so no shuffle is
    needed to number the records.
    """
    place = F.monotonically_increasing_id()
    return messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.shiftright(place, 33).cast("int").alias("partition"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish(messages: DataFrame, sink: str | None = None,
            kafka_options: dict[str, str] | None = None, mode: str = "append",
            lineage: tuple[str, ...] = ()) -> None:
    """Write ``(topic, key, value)`` rows to Kafka, or to Parquet at ``sink``.

    Kafka writes are at-least-once (the producer may retry); the topic is taken
    from each row. Parquet output is partitioned by topic and written with
    ``mode`` (``overwrite`` makes a retried write idempotent); it also keeps
    the ``lineage`` columns (for example the poll id) beside each message.
    """
    rows = messages.select(*lineage, "topic", F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))
    if kafka_options:
        rows = rows.drop(*lineage)
    if kafka_options:
        rows.write.format("kafka").options(**kafka_options).save()
    else:
        rows.write.mode(mode).partitionBy("topic").parquet(sink)
