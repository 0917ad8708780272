"""Loading the raw zone into the typed tables ``stock_data`` and ``stock_alerts``.

A load keeps one row per broker position, casts every column to its fixed
type, refuses rows that break the tables' limits (reported with a reason), and
writes Parquet partitioned by arrival ``year/month/day``. Writes use dynamic
partition overwrite: a load replaces exactly the days it covers, so a rerun
never adds rows and other days are untouched.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tickline import schemas
from tickline.functions import times
from tickline.sources.tables import day_filter, distinct_records, range_filter

log = logging.getLogger(__name__)

QUOTE_TABLE = "stock_data"
ALERT_TABLE = "stock_alerts"
PARTITION_COLUMNS = ["year", "month", "day"]


def _too_long(c: str, limit: int) -> Column:
    return F.char_length(F.col(c)) > limit


def _bad_time(c: str, allow_digits: bool = False) -> Column:
    text = F.col(c)
    ok = times.iso_time(text).isNotNull()
    if allow_digits:
        ok = ok | text.rlike(times.DIGITS)
    return text.isNotNull() & ~ok


def quote_reject_reason() -> Column:
    """First reason a quote row is refused, in a fixed order; null when it loads."""
    return (F.when(_too_long("symbol", schemas.MAX_SYMBOL), "symbol_too_long")
            .when(_too_long("source", schemas.MAX_SOURCE), "source_too_long")
            .when(_too_long("kafka_topic", schemas.MAX_TOPIC), "topic_too_long")
            .when(_too_long("data_type", schemas.MAX_DATA_TYPE), "data_type_too_long")
            .when(_bad_time("timestamp", allow_digits=True), "bad_timestamp")
            .when(_bad_time("processed_at"), "bad_processed_at")
            .when(_bad_time("ingested_at"), "bad_ingested_at"))


def alert_reject_reason() -> Column:
    """First reason an alert row is refused, in a fixed order; null when it loads."""
    return (F.when(_too_long("symbol", schemas.MAX_SYMBOL), "symbol_too_long")
            .when(_too_long("alert_type", schemas.MAX_ALERT_TYPE), "alert_type_too_long")
            .when(_too_long("kafka_topic", schemas.MAX_TOPIC), "topic_too_long")
            .when(_too_long("data_type", schemas.MAX_DATA_TYPE), "data_type_too_long")
            .when(_bad_time("timestamp"), "bad_timestamp")
            .when(_bad_time("ingested_at"), "bad_ingested_at"))


def flag_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Distinct raw quote records with their reject reason (null when loadable)."""
    return distinct_records(raw_quotes).withColumn("reject_reason", quote_reject_reason())


def flag_alerts(raw_alerts: DataFrame) -> DataFrame:
    return distinct_records(raw_alerts).withColumn("reject_reason", alert_reject_reason())


def type_quotes(rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Cast loadable raw quote rows to the ``stock_data`` schema."""
    return rows.select(
        "symbol",
        times.event_time(F.col("timestamp"), F.col("date")).alias("timestamp"),
        "open", "high", "low", "close",
        F.when(~F.isnan("volume"), F.col("volume").try_cast("bigint")).alias("volume"),
        times.iso_time(F.col("processed_at")).alias("processed_at"),
        "source", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
        times.iso_time(F.col("ingested_at")).alias("ingested_at"),
        "data_type",
        (loaded_at if loaded_at is not None else F.localtimestamp()).alias("loaded_at"),
        "year", "month", "day")


def type_alerts(rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Cast loadable raw alert rows to the ``stock_alerts`` schema."""
    return rows.select(
        "symbol", "alert_type", "current_price", "threshold",
        times.iso_time(F.col("timestamp")).alias("timestamp"),
        "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
        times.iso_time(F.col("ingested_at")).alias("ingested_at"),
        "data_type",
        (loaded_at if loaded_at is not None else F.localtimestamp()).alias("loaded_at"),
        "year", "month", "day")


def quote_rows(raw_quotes: DataFrame, loaded_at: Column | None = None,
               columns: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """The typed quote table's rows: one per broker record, rejects excluded.

    ``columns`` keeps only those typed columns (plus the broker key) before
    copies are removed, so the scan and the deduplication shuffle carry only
    what a caller needs. ``dedupe=False`` skips removing copies, for callers
    whose result copies cannot change (a latest row, an existence test).
    """
    typed = type_quotes(raw_quotes.where(quote_reject_reason().isNull()), loaded_at)
    if columns:
        typed = typed.select(*dict.fromkeys(schemas.RAW_KEY + list(columns)))
    return distinct_records(typed) if dedupe else typed


def alert_rows(raw_alerts: DataFrame, loaded_at: Column | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """The typed alert table's rows: one per broker record, rejects excluded."""
    typed = type_alerts(raw_alerts.where(alert_reject_reason().isNull()), loaded_at)
    if columns:
        typed = typed.select(*dict.fromkeys(schemas.RAW_KEY + list(columns)))
    return distinct_records(typed)


def load_reject_report(raw_quotes: DataFrame, raw_alerts: DataFrame) -> DataFrame:
    """Every raw record a load refuses, with the first reason that applies.

    Copies of a record get the same reason, so copies are removed after the
    rows are cut to (table, key, reason).
    """
    def report(raw: DataFrame, reason: Column, table: str) -> DataFrame:
        return distinct_records(
            raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(table).alias("table_name"), *schemas.RAW_KEY, "reason"))
    return report(raw_quotes, quote_reject_reason(), QUOTE_TABLE).unionByName(
        report(raw_alerts, alert_reject_reason(), ALERT_TABLE))


# ----------------------------------------------------------------------------
# Tables on storage


def table_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def clustered(rows: DataFrame) -> DataFrame:
    """Rows dealt by arrival day and ordered by symbol and event time within each file.

    Each day goes to as few tasks as its size needs, so a day has few files, and
    their min/max statistics let symbol and time filters skip row groups.
    """
    return rows.hint("rebalance", *PARTITION_COLUMNS) \
        .sortWithinPartitions(*PARTITION_COLUMNS, "symbol", "timestamp")


def write_partitions(rows: DataFrame, path: str) -> None:
    """Replace exactly the arrival days present in ``rows``; create the table if absent."""
    (clustered(rows).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def write_day(rows: DataFrame, path: str, day: dt.date) -> None:
    """Replace one arrival day by ``rows``, all of that day; without rows the day is emptied."""
    (rows.sortWithinPartitions("symbol", "timestamp").drop(*PARTITION_COLUMNS).write.mode("overwrite")
     .parquet(f"{path}/year={day.year}/month={day.month}/day={day.day}"))


def read_curated(spark: SparkSession, root: str, table: str) -> DataFrame:
    schema = schemas.STOCK_DATA if table == QUOTE_TABLE else schemas.STOCK_ALERTS
    path = table_location(root, table)
    return spark.read.schema(schema).parquet(path)


def register_tables(spark: SparkSession, root: str, database: str | None = None) -> None:
    """Expose both typed tables to SQL, creating them only if they do not exist.

    ``loaded_at`` defaults to the insert's clock for SQL inserts that omit it.
    Loads write the tables' folders directly; calling this again afterwards
    registers the arrival-day partitions they added.
    """
    prefix = f"{database}." if database else ""
    for table, schema in ((QUOTE_TABLE, schemas.STOCK_DATA), (ALERT_TABLE, schemas.STOCK_ALERTS)):
        columns = schema.replace("loaded_at TIMESTAMP_NTZ", "loaded_at TIMESTAMP_NTZ DEFAULT localtimestamp()")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}{table} ({columns}) USING parquet "
                  f"PARTITIONED BY (year, month, day) LOCATION '{table_location(root, table)}'")
        try:
            spark.sql(f"ALTER TABLE {prefix}{table} RECOVER PARTITIONS")
        except Exception as exc:  # nothing loaded yet: the folder does not exist
            if "does not exist" not in str(exc):
                raise


def load_registered(spark: SparkSession, database: str, table: str, rows: DataFrame) -> DataFrame:
    """Load ``rows`` into a registered typed table, replacing the arrival days they cover; returns the table."""
    name = f"{database}.{table}"
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    write_partitions(rows, location)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


STATUS_SCHEMA = "table_name STRING, day DATE, status STRING, rows_loaded BIGINT, rows_rejected BIGINT"


def _load_one(flagged: DataFrame, typer, path: str, name: str, day: dt.date) -> tuple[str, int, int]:
    obs = Observation(f"{name}_{os.urandom(4).hex()}")
    observed = flagged.observe(obs, F.count(F.lit(1)).alias("records"),
                               F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    write_day(typer(observed.where(F.col("reject_reason").isNull())), path, day)
    metrics = obs.get
    records, rejected = int(metrics["records"]), int(metrics["rejected"])
    return ("empty" if records == 0 else "loaded"), records - rejected, rejected


def load_day(spark: SparkSession, raw_quotes: DataFrame, raw_alerts: DataFrame,
             day: dt.date, root: str) -> DataFrame:
    """Load one arrival day into both typed tables, replacing that day.

    Returns one status row per table: 'loaded', 'empty' (no raw rows that day)
    or 'failed'; a failure of one table does not stop the other. Counts come
    from metrics observed during the write, so the raw day is scanned once.
    """
    results = []
    for table, raw, flag, typer in ((QUOTE_TABLE, raw_quotes, flag_quotes, type_quotes),
                                    (ALERT_TABLE, raw_alerts, flag_alerts, type_alerts)):
        try:
            status, loaded, rejected = _load_one(
                flag(raw.where(day_filter(day))), typer, table_location(root, table), table, day)
        except Exception:
            log.exception("loading %s for %s failed", table, day)
            status, loaded, rejected = "failed", 0, 0
        results.append((table, day, status, loaded, rejected))
    return spark.createDataFrame(results, STATUS_SCHEMA)


BACKFILL_SCHEMA = ("day DATE, quotes_status STRING, alerts_status STRING, quotes_rows BIGINT, "
                   "alerts_rows BIGINT, succeeded BOOLEAN")


def _load_range(spark: SparkSession, raw: DataFrame, flag, typer, path: str, schema: str,
                start: dt.date, end: dt.date) -> list[dt.date]:
    """Load a range of days in one write; returns the days that fail.

    A range that fails is split in two until only the failing days are left.
    Days that held rows before and get none now are emptied.
    """
    try:
        rows = flag(raw.where(range_filter(start, end))).where(F.col("reject_reason").isNull())
        before = {r[0] for r in _days(_read_or_empty(spark, path, schema), start, end).collect()}
        write_partitions(typer(rows), path)
        if before:
            for day in before - {r[0] for r in _days(rows, start, end).collect()}:
                write_day(typer(rows.limit(0)), path, day)
        return []
    except Exception:
        log.exception("loading %s for %s to %s failed", path, start, end)
    if start == end:
        return [start]
    middle = start + (end - start) // 2
    return [*_load_range(spark, raw, flag, typer, path, schema, start, middle),
            *_load_range(spark, raw, flag, typer, path, schema, middle + dt.timedelta(days=1), end)]


def _days(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return rows.where(range_filter(start, end)).select(F.make_date("year", "month", "day").alias("day")).distinct()


def backfill_range(spark: SparkSession, raw_quotes: DataFrame, raw_alerts: DataFrame,
                   start: dt.date, end: dt.date, root: str) -> DataFrame:
    """Load every arrival day from ``start`` to ``end`` inclusive into both tables.

    One partition-pruned scan and one write per table cover the range; only a
    failing range is loaded again in parts. Returns one row per day of the
    range, days without raw rows included ('empty', 0 rows, succeeded). Rows are
    counted in the written tables; of the raw zone only the day columns are read again.
    """
    if start > end:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    report = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    for prefix, table, raw, flag, typer, schema in (
            ("quotes", QUOTE_TABLE, raw_quotes, flag_quotes, type_quotes, schemas.STOCK_DATA),
            ("alerts", ALERT_TABLE, raw_alerts, flag_alerts, type_alerts, schemas.STOCK_ALERTS)):
        path = table_location(root, table)
        failed = _load_range(spark, raw, flag, typer, path, schema, start, end)
        is_failed = F.col("day").isin(failed) if failed else F.lit(False)
        present = _days(raw.select(*PARTITION_COLUMNS), start, end).withColumn("present", F.lit(True))
        loaded = _read_or_empty(spark, path, schema).where(range_filter(start, end)) \
            .groupBy(F.make_date("year", "month", "day").alias("day")).agg(F.count(F.lit(1)).alias("loaded"))
        # At most one row per day of the range on either side.
        report = report.join(F.broadcast(present), "day", "left").join(F.broadcast(loaded), "day", "left") \
            .withColumns({f"{prefix}_status": F.when(is_failed, "failed").when(F.col("present"), "loaded").otherwise("empty"),
                          f"{prefix}_rows": F.when(is_failed, 0).otherwise(F.coalesce("loaded", F.lit(0))).cast("bigint")}) \
            .drop("present", "loaded")
    return report.select(
        "day", "quotes_status", "alerts_status", "quotes_rows", "alerts_rows",
        ((F.col("quotes_status") != "failed") & (F.col("alerts_status") != "failed")).alias("succeeded"))


def merge_quotes(spark: SparkSession, table_path: str, raw_quotes: DataFrame) -> DataFrame:
    """Insert-only merge of raw quotes into the typed quote table, keyed by broker position."""
    return _merge(spark, table_path, raw_quotes, quote_rows(raw_quotes), schemas.STOCK_DATA)


def merge_alerts(spark: SparkSession, table_path: str, raw_alerts: DataFrame) -> DataFrame:
    """Insert-only merge of raw alerts into the typed alert table, keyed by broker position."""
    return _merge(spark, table_path, raw_alerts, alert_rows(raw_alerts), schemas.STOCK_ALERTS)


def _merge(spark: SparkSession, table_path: str, raw: DataFrame, incoming: DataFrame,
           schema: str) -> DataFrame:
    """Append the ``incoming`` rows whose broker position is not yet in the table.

    Records already in the table keep every value (``loaded_at`` included); new
    records are appended into their arrival-day partitions. A record's arrival
    day is part of its identity, so only the table's partitions from the
    first to the last day of the input are read and compared: the anti-join never scans the
    whole table for an incremental merge. Merging the same input again appends
    nothing.
    """
    existing = _read_or_empty(spark, table_path, schema)
    arrival = F.make_date("year", "month", "day")
    first, last = raw.agg(F.min(arrival), F.max(arrival)).first()
    existing = existing.where(range_filter(first, last)) if first else existing.limit(0)
    key = schemas.RAW_KEY + PARTITION_COLUMNS
    new_rows = incoming.join(existing.select(*key), key, "left_anti")
    clustered(new_rows).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The typed table at ``path``, or an empty one when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
