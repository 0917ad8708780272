"""Continuously maintained results over arriving raw files and broker records.

Each query's final state equals its batch counterpart once all input has
arrived, whatever the order of files and the split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline import schemas
from tickline.functions import jsontext, numbers, times
from tickline.operators import curated, dashboard, views
from tickline.operators.alerts import alert_threshold, alert_type, rules_side
from tickline.operators.envelope import decode_with_rejects
from tickline.operators.publish import message_key, publish, quote_messages
from tickline.sources.tables import distinct_records
from tickline.streaming.common import start_snapshots, with_trigger

DASHBOARD_INTERVAL = "30 seconds"

LATEST_SCHEMA = ("symbol STRING, timestamp TIMESTAMP_NTZ, current_price DOUBLE, open DOUBLE, "
                 "high DOUBLE, low DOUBLE, volume BIGINT, daily_change_pct DOUBLE")
SUMMARY_SCHEMA = ("symbol STRING, trade_date DATE, day_open DOUBLE, day_high DOUBLE, day_low DOUBLE, "
                  "day_close DOUBLE, total_volume BIGINT, data_points BIGINT, daily_change_pct DOUBLE")
METRICS_SCHEMA = ("symbol STRING, data_points BIGINT, start_price DOUBLE, current_price DOUBLE, "
                  "pct_change DOUBLE, direction STRING")
COUNTS_SCHEMA = "data_type STRING, symbol STRING, records BIGINT"
CANDLES_SCHEMA = ("symbol STRING, candle_start TIMESTAMP_NTZ, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, quotes BIGINT")
ALERTS_SCHEMA = ("partition INT, offset BIGINT, symbol STRING, alert_type STRING, "
                 "current_price DOUBLE, threshold DOUBLE, timestamp TIMESTAMP_NTZ")


def latest_prices_stream(raw_quotes: DataFrame) -> DataFrame:
    """Newest loadable ``stock-data`` quote per symbol; copies cannot change a maximum."""
    loadable = raw_quotes.where(curated.quote_reject_reason().isNull())
    return views.latest_prices(curated.type_quotes(loadable))


def daily_summary_stream(raw_quotes: DataFrame) -> DataFrame:
    """The daily summary over deduplicated loadable quotes; late rows update old dates."""
    return views.daily_summary(curated.quote_rows(raw_quotes), ordered=False)


def price_metrics_stream(raw_quotes: DataFrame) -> DataFrame:
    return dashboard.price_metrics(raw_quotes)


def ingest_counts_stream(raw_quotes: DataFrame, raw_alerts: DataFrame) -> DataFrame:
    """Running distinct-record counts per (data_type, symbol) over both zones.

    The count of records arriving in each micro-batch is reported as the
    observed metric ``arrived`` in the query's progress.
    """
    cols = ["kafka_topic", "kafka_partition", "kafka_offset", "data_type", "symbol"]
    both = raw_quotes.select(*cols).unionByName(raw_alerts.select(*cols)) \
        .observe("arrived", F.count(F.lit(1)).alias("records"))
    return (distinct_records(both)
            .groupBy("data_type", "symbol").agg(F.count(F.lit(1)).alias("records")))


def batch_totals(query: StreamingQuery, name: str = "arrived") -> list[tuple[int, int]]:
    """(batch id, records) of the observed metric ``name`` in each recent micro-batch."""
    totals = []
    for progress in query.recentProgress:
        metrics = (progress.get("observedMetrics") or {}).get(name)
        if metrics is not None:
            totals.append((progress["batchId"], int(metrics["records"])))
    return totals


def price_alert_stream(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts from the quote topic against a fixed rule table (a stream-static join)."""
    quotes = decode_with_rejects(records.where(F.col("topic") == schemas.QUOTES_TOPIC), copies=False)[0]
    kind = alert_type(F.col("close"), F.col("rule_low"), F.col("rule_high"))
    alerts = (quotes.join(rules_side(rules), "symbol")
              .withColumn("alert_type", kind).where(F.col("alert_type").isNotNull())
              .select("partition", "offset", "symbol", "alert_type",
                    F.col("close").alias("current_price"),
                    alert_threshold(F.col("alert_type"), F.col("rule_low"), F.col("rule_high"))
                    .alias("threshold"),
                    times.iso_time(F.col("processed_at")).alias("timestamp")))
    # Only alerts are remembered, not all quotes.
    return distinct_records(alerts, ["partition", "offset"])


def price_candles_stream(records: DataFrame) -> DataFrame:
    """Open, close, high, low and number of quotes per symbol and full hour of the quotes' own times.

    A late quote corrects its own hour. Ties in time go by partition, then offset. A null symbol is a group.
    """
    quotes = decode_with_rejects(records.where(F.col("topic") == schemas.QUOTES_TOPIC))[0]
    priced = quotes.select("symbol", "close", F.struct(times.quote_time(F.col("timestamp")).alias("at"), "partition", "offset").alias("place")) \
        .where(F.col("place.at").isNotNull() & numbers.is_number(F.col("close")))
    hour = F.date_trunc("HOUR", F.col("place.at").cast("timestamp")).cast("timestamp_ntz")
    return priced.groupBy("symbol", hour.alias("candle_start")).agg(
        F.min_by("close", "place").alias("open"), F.max_by("close", "place").alias("close"),
        F.max("close").alias("high"), F.min("close").alias("low"), F.count(F.lit(1)).alias("quotes"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alert rows as ``(topic, key, value)`` messages for the alert topic."""
    value = jsontext.encode("symbol", "alert_type", "current_price", "threshold",
                            times.iso_text(F.col("timestamp")).alias("timestamp"))
    return alerts.select(F.lit(schemas.ALERTS_TOPIC).alias("topic"),
                         message_key(F.col("symbol")).alias("key"), value.alias("value"))


def start_price_alerts(records: DataFrame, rules: DataFrame, out_root: str, checkpoint: str,
                       interval: str | None = None,
                       kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Raise alerts as quotes arrive; write them and publish them to the alert topic.

    Each micro-batch writes its alerts to ``out_root/alerts/epoch=<id>`` (an
    idempotent rewrite if the batch is retried) and publishes the messages.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{out_root}/alerts/epoch={epoch_id}")
            publish(alert_messages(batch), f"{out_root}/topics/epoch={epoch_id}", kafka_options,
                    mode="overwrite")
        finally:
            batch.unpersist()

    writer = (price_alert_stream(records, rules).writeStream.outputMode("append")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start()


def start_quote_publisher(polls_stream: DataFrame, rules: DataFrame, checkpoint: str,
                          sink: str | None = None, kafka_options: dict[str, str] | None = None,
                          interval: str | None = None) -> StreamingQuery:
    """Turn arriving polls into quote and alert messages and publish them continuously.

    Stateless: each poll yields its quote message and at most one alert (a
    stream-static join with the rules). Messages go to Kafka with
    ``kafka_options`` (at-least-once), else to Parquet at ``sink`` partitioned
    by topic, through the exactly-once file sink.
    """
    messages = quote_messages(polls_stream, rules).select(
        "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if kafka_options:
        writer = (messages.writeStream.format("kafka").options(**kafka_options)
                  .option("checkpointLocation", checkpoint))
    else:
        writer = (messages.writeStream.format("parquet").partitionBy("topic")
                  .option("path", sink).option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start()


def start_dashboard_metrics(raw_quotes: DataFrame, out: str, checkpoint: str,
                            interval: str | None = DASHBOARD_INTERVAL,
                            keep_last: int | None = 3) -> StreamingQuery:
    """Keep the per-symbol dashboard metrics current, refreshed every 30 seconds.

    Each refresh writes the full metric table as a new snapshot; readers take
    the newest with :func:`tickline.streaming.common.latest_snapshot`. Only the
    newest ``keep_last`` snapshots of the run are kept.
    """
    return start_snapshots(price_metrics_stream(raw_quotes), out, checkpoint, interval,
                           "dashboard_metrics", keep_last)


def start_live(result: DataFrame, out: str, checkpoint: str, interval: str | None,
               name: str | None = None) -> StreamingQuery:
    return start_snapshots(result, out, checkpoint, interval, name)
