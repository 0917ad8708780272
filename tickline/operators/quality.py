"""Quality checks of landed quotes, and the compaction of the raw zone."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import numbers, times
from tickline.operators.curated import PARTITION_COLUMNS
from tickline.schemas import RAW_KEY
from tickline.sources.tables import distinct_records

MAX_FAILED_SHARE = 0.01


def _above(a: str, b: str) -> Column:
    """Whether ``a`` is above ``b``; never with a null or NaN side."""
    return numbers.is_number(F.col(a)) & numbers.is_number(F.col(b)) & (F.col(a) > F.col(b))


def quote_checks() -> dict[str, Column]:
    """For each check of a raw quote, whether the record fails it."""
    close = F.col("close")
    return {"no_time": times.event_time(F.col("timestamp"), F.col("date")).isNull(),
            "no_price": ~F.coalesce(numbers.is_number(close) & (close > 0), F.lit(False)),
            "broken_bar": _above("low", "high") | _above("low", "open") | _above("open", "high") | _above("low", "close") | _above("close", "high"),
            "odd_symbol": ~F.coalesce(F.col("symbol").rlike(r"^[A-Z0-9.-]+\z"), F.lit(False))}


def failing_records(raw_quotes: DataFrame) -> DataFrame:
    """Each distinct record that fails a check, once, with all its ``failed_checks``."""
    failed = F.array_compact(F.array(*(F.when(fails, name) for name, fails in quote_checks().items())))
    return distinct_records(raw_quotes.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0))


def quality_report(raw_quotes: DataFrame, limit: float = MAX_FAILED_SHARE) -> DataFrame:
    """Per arrival day and check: records, failures, their share, and whether the share is within ``limit``."""
    checks = quote_checks()
    flagged = distinct_records(raw_quotes.select(
        *RAW_KEY, times.arrival_date(*map(F.col, PARTITION_COLUMNS)).alias("arrival_date"), *(c.alias(n) for n, c in checks.items())))
    days = flagged.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("records"), *(F.count_if(F.col(n)).alias(n) for n in checks))
    rows = F.explode(F.array(*(F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failed")) for n in checks))).alias("check")
    share = F.col("failed") / F.col("records")
    return days.select("arrival_date", "records", rows).select("arrival_date", "check.check_name", "records", "check.failed") \
        .withColumns({"failed_share": share, "passed": share <= limit})


def write_compacted(raw: DataFrame, path: str) -> None:
    """Write every distinct record, unchanged, to a new zone with few files for each arrival day."""
    distinct_records(raw).hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, *RAW_KEY) \
        .write.partitionBy(*PARTITION_COLUMNS).parquet(path)


def compaction_report(before: DataFrame, after: DataFrame, zone: str) -> DataFrame:
    """Per arrival day: stored rows of the old zone and of the new one."""
    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(times.arrival_date(*map(F.col, PARTITION_COLUMNS)).alias("arrival_date")).agg(F.count(F.lit(1)).alias(name))
    return count(before, "rows_before").join(count(after, "records"), "arrival_date", "full") \
        .select(F.lit(zone).alias("zone"), "arrival_date", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                F.coalesce("records", F.lit(0)).alias("records"))


def compact_zone(spark: SparkSession, path: str, schema: str) -> str:
    """Compact the zone at ``path`` in place; returns the folder that now holds its old files.

    The new files are written beside the zone and counted before two renames swap the folders, so a run that
    fails leaves all records where they were or in the returned folder. No file is deleted. Pause writers meanwhile.
    """
    zone, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    new, old = f"{zone}.compacted-{run}", f"{zone}.before-{run}"
    raw = spark.read.schema(schema).parquet(zone)
    write_compacted(raw, new)
    written = spark.read.schema(schema).parquet(new)
    if distinct_records(raw.select(*RAW_KEY)).count() != written.count():
        raise RuntimeError(f"{new} does not hold every record of {zone}; the zone is unchanged")
    folder = spark._jvm.org.apache.hadoop.fs.Path
    store = folder(zone).getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.rename(folder(zone), folder(old)):
        raise RuntimeError(f"{zone} could not be renamed; it is unchanged")
    if not store.rename(folder(new), folder(zone)):
        store.rename(folder(old), folder(zone))
        raise RuntimeError(f"{new} could not take the place of {zone}")
    return old
