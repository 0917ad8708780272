"""Schemas of every table and message the pipeline reads or writes, as DDL text.

Names are lower case. Times that arrive in several encodings stay strings
until they are parsed (see ``tickline.functions.times``).
"""

# Broker record, as the Kafka source presents it.
BROKER_RECORD = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT")

# Topic names used by the pipeline.
QUOTES_TOPIC = "stock-data"
ALERTS_TOPIC = "stock-alerts"
DATA_TOPICS = (QUOTES_TOPIC, ALERTS_TOPIC)

# Source tags of quote records, by provider: full quote, bare price, daily bars, intraday bar.
SOURCE_FULL_QUOTE = "finnhub"
SOURCE_PRICE = "twelvedata"
SOURCE_DAILY_BARS = "alpha_vantage_historical"
SOURCE_INTRADAY_BAR = "alpha_vantage"

# Every field a quote or alert message may carry, by exact name. Prices are
# numbers; text fields keep numbers as their digits (epoch-second timestamps).
MESSAGE_FIELDS_DDL = (
    "symbol STRING, timestamp STRING, date STRING, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume DOUBLE, processed_at STRING, source STRING, "
    "data_type STRING, alert_type STRING, current_price DOUBLE, threshold DOUBLE")

# Raw zone, one file set per kind, partitioned by arrival year/month/day.
RAW_QUOTE = (
    "symbol STRING, timestamp STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume DOUBLE, processed_at STRING, source STRING, kafka_topic STRING, "
    "kafka_partition INT, kafka_offset BIGINT, kafka_timestamp BIGINT, ingested_at STRING, "
    "data_type STRING, year INT, month INT, day INT")

RAW_ALERT = (
    "symbol STRING, alert_type STRING, current_price DOUBLE, threshold DOUBLE, timestamp STRING, "
    "kafka_topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_timestamp BIGINT, "
    "ingested_at STRING, data_type STRING, year INT, month INT, day INT")

# What the landing stream writes: volume as a whole number, one schema for every file.
LANDED_QUOTE = (
    "symbol STRING, timestamp STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, processed_at STRING, source STRING, kafka_topic STRING, "
    "kafka_partition INT, kafka_offset BIGINT, kafka_timestamp BIGINT, ingested_at STRING, "
    "data_type STRING, year INT, month INT, day INT")

# Curated (typed) tables, partitioned by arrival year/month/day.
STOCK_DATA = (
    "symbol STRING, timestamp TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, processed_at TIMESTAMP_NTZ, source STRING, kafka_topic STRING, "
    "kafka_partition INT, kafka_offset BIGINT, kafka_timestamp BIGINT, ingested_at TIMESTAMP_NTZ, "
    "data_type STRING, loaded_at TIMESTAMP_NTZ, year INT, month INT, day INT")

STOCK_ALERTS = (
    "symbol STRING, alert_type STRING, current_price DOUBLE, threshold DOUBLE, "
    "timestamp TIMESTAMP_NTZ, kafka_topic STRING, kafka_partition INT, kafka_offset BIGINT, "
    "kafka_timestamp BIGINT, ingested_at TIMESTAMP_NTZ, data_type STRING, "
    "loaded_at TIMESTAMP_NTZ, year INT, month INT, day INT")

ALERT_RULES = (
    "symbol STRING, low DOUBLE, high DOUBLE")

QUOTE_POLLS = (
    "poll_id BIGINT, symbol STRING, polled_at TIMESTAMP_NTZ, primary_status INT, "
    "primary_body STRING, fallback_status INT, fallback_body STRING")

SERIES_RESPONSES = (
    "request_id BIGINT, symbol STRING, requested_at TIMESTAMP_NTZ, series STRING, "
    "status INT, body STRING")

# Identity of a landed record: its broker position.
RAW_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]
BROKER_KEY = ["topic", "partition", "offset"]

# Length limits of the curated tables' text columns, in characters.
MAX_SYMBOL = 10
MAX_SOURCE = 50
MAX_ALERT_TYPE = 20
MAX_TOPIC = 50
MAX_DATA_TYPE = 20
