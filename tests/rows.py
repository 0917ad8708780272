"""Builders of small, hand-made input rows for tests."""

from __future__ import annotations

from tickline import schemas

RAW_QUOTE_DEFAULTS = dict(
    symbol="AAPL", timestamp="1704205800", date=None, open=10.0, high=12.0, low=9.0, close=11.0,
    volume=100.0, processed_at="2024-01-02T14:30:00.123456", source="finnhub",
    kafka_topic="stock-data", kafka_partition=0, kafka_offset=0, kafka_timestamp=1704205800500,
    ingested_at="2024-01-02T14:31:00", data_type="stock-data", year=2024, month=1, day=2)

RAW_ALERT_DEFAULTS = dict(
    symbol="AAPL", alert_type="HIGH_PRICE", current_price=201.0, threshold=200.0,
    timestamp="2024-01-02T14:30:00.123456", kafka_topic="stock-alerts", kafka_partition=0,
    kafka_offset=0, kafka_timestamp=1704205800500, ingested_at="2024-01-02T14:31:00",
    data_type="alerts", year=2024, month=1, day=2)

RULES = [("AAPL", 150.0, 200.0), ("MSFT", 300.0, 400.0)]


def _order(schema: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in schema.split(",")]


def raw_quotes(spark, *rows: dict):
    cols = _order(schemas.RAW_QUOTE)
    data = [tuple({**RAW_QUOTE_DEFAULTS, "kafka_offset": i, **r}[c] for c in cols)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RAW_QUOTE)


def raw_alerts(spark, *rows: dict):
    cols = _order(schemas.RAW_ALERT)
    data = [tuple({**RAW_ALERT_DEFAULTS, "kafka_offset": i, **r}[c] for c in cols)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RAW_ALERT)


def rules(spark, data=None):
    return spark.createDataFrame(data or RULES, schemas.ALERT_RULES)


def polls(spark, *rows: tuple):
    """Rows of (poll_id, symbol, primary_status, primary_body, fallback_status, fallback_body)."""
    import datetime as dt
    data = [(p, s, dt.datetime(2024, 1, 2, 14, 30, 0), ps, pb, fs, fb) for p, s, ps, pb, fs, fb in rows]
    return spark.createDataFrame(data, schemas.QUOTE_POLLS)


def responses(spark, *rows: tuple):
    """Rows of (request_id, series, status, body)."""
    import datetime as dt
    data = [(r, "AAPL", dt.datetime(2024, 1, 9), s, st, b) for r, s, st, b in rows]
    return spark.createDataFrame(data, schemas.SERIES_RESPONSES)
