"""Broker topics as DataFrames, in the Kafka source's column layout.

With ``kafka_options`` (for example ``{"kafka.bootstrap.servers": ...}``) the
records come from Kafka itself, all partitions from the earliest offset.
Without it they come from Parquet files holding the same columns, which is how
captured topics are replayed and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline import schemas


def _kafka_reader(reader, kafka_options: dict[str, str], topics):
    return (reader.format("kafka").options(**kafka_options)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest"))


def read_records(spark: SparkSession, path: str | None = None,
                 kafka_options: dict[str, str] | None = None,
                 topics=schemas.DATA_TOPICS) -> DataFrame:
    """All records of ``topics`` in one batch read."""
    if kafka_options:
        df = _kafka_reader(spark.read, kafka_options, topics).option("endingOffsets", "latest").load()
    else:
        df = spark.read.schema(schemas.BROKER_RECORD).parquet(path)
    return df.where(F.col("topic").isin(*topics))


def stream_records(spark: SparkSession, path: str | None = None,
                   kafka_options: dict[str, str] | None = None,
                   topics=schemas.DATA_TOPICS, max_files_per_trigger: int | None = None,
                   min_offsets_per_trigger: int | None = None,
                   max_trigger_delay: str | None = None) -> DataFrame:
    """The same records as a stream; files are picked up as they arrive."""
    if kafka_options:
        reader = _kafka_reader(spark.readStream, kafka_options, topics)
        if min_offsets_per_trigger:
            reader = reader.option("minOffsetsPerTrigger", str(min_offsets_per_trigger))
        if max_trigger_delay:
            reader = reader.option("maxTriggerDelay", max_trigger_delay)
        df = reader.load()
    else:
        reader = spark.readStream.schema(schemas.BROKER_RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(path)
    return df.where(F.col("topic").isin(*topics))


def topic_replay(records: DataFrame) -> DataFrame:
    """Every quote and alert record once, in the broker's own layout.

    A record exported twice (same topic, partition and offset) appears once;
    the same value at two offsets stays two records. The copies are identical
    rows, so a row-level ``distinct`` (hash aggregation, no sort) removes them.
    """
    return (records.where(F.col("topic").isin(*schemas.DATA_TOPICS))
            .distinct()
            .select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value"))
