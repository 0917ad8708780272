"""Table and raw-zone readers.

A table is a Parquet file or folder named ``<name>.parquet`` under a base
folder. Readers return lazy DataFrames; callers select the columns they need
so that the Parquet scan reads only those (column pruning) and their filters
reach the scan (predicate pushdown).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline import schemas
from tickline.functions.text import RAW_FOLDERS, partition_path


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_raw_zone(spark: SparkSession, path: str, kind: str, base_path: str | None = None,
                  landed: bool = False) -> DataFrame:
    """Raw quote (``kind='quotes'``) or alert files with the fixed raw schema.

    ``path`` may be the zone root, partitioned by ``year=/month=/day=``, a
    single Parquet file that carries those as columns, or a sub-folder of the
    zone; give the zone root as ``base_path`` to keep the day columns then.
    ``landed=True`` reads quote files written by the landing stream, which
    store ``volume`` as a whole number; it is widened to the raw schema's double.
    """
    if kind == "quotes" and landed:
        schema = schemas.LANDED_QUOTE
    else:
        schema = schemas.RAW_QUOTE if kind == "quotes" else schemas.RAW_ALERT
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.parquet(path)
    return as_raw_quotes(df) if kind == "quotes" and landed else df


def as_raw_quotes(landed_quotes: DataFrame) -> DataFrame:
    """Landed quote rows in the raw quote schema (volume as a double)."""
    return landed_quotes.withColumn("volume", landed_quotes["volume"].cast("double"))


def read_raw_day(spark: SparkSession, lake_root: str, kind: str, day: dt.date) -> DataFrame:
    """One arrival day of a landed raw zone, read straight from its day folder.

    ``lake_root`` is the folder holding ``raw/stock-data`` and ``raw/alerts``.
    The kind's folder is the ``basePath``, so year, month and day stay columns.
    """
    folder_kind = "stock-data" if kind == "quotes" else "alerts"
    root = lake_root.rstrip("/")
    return read_raw_zone(spark, f"{root}/{partition_path(folder_kind, day.year, day.month, day.day)}",
                         kind, base_path=f"{root}/{RAW_FOLDERS[folder_kind]}", landed=True)


def day_filter(day: dt.date):
    """Predicate on the arrival-day columns; prunes partitions or row groups."""
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)


def range_filter(start: dt.date, end: dt.date):
    """Arrival days from ``start`` to ``end`` inclusive, on the partition columns."""
    arrival = F.make_date("year", "month", "day")
    return arrival.between(F.lit(start), F.lit(end))


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per broker position: copies of a record written twice are dropped.

    Copies of a record are identical in every column, so on a batch a row-level
    ``distinct`` removes them with a hash aggregation that pre-combines on each
    executor (``dropDuplicates`` on the key would plan a sort-based aggregate).
    The shuffle is hashed over whole rows, which spreads evenly even when one
    symbol holds a large share of them. A stream keeps only the key in its
    deduplication state, for the life of the query.
    """
    if df.isStreaming:
        return df.dropDuplicates(key or schemas.RAW_KEY)
    return df.distinct()
