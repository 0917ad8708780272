-- Days of the range on which a ruled symbol has no stock-data quote.
WITH q AS (
  SELECT symbol, CASE WHEN regexp_full_match("timestamp", '[0-9]+')
         THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST("timestamp" AS BIGINT))
         ELSE coalesce(CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(TRY_CAST("date" AS DATE) AS TIMESTAMP) END) END AS "timestamp",
    open, high, low, close,
    CASE WHEN isnan(volume) THEN NULL ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(processed_at AS TIMESTAMP) END AS processed_at, source, kafka_topic, kafka_partition, kafka_offset,
    kafka_timestamp, CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END AS ingested_at, data_type, "year", "month", "day"
  FROM (SELECT DISTINCT * FROM raw_quotes)
  WHERE NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(source) > 50, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '[0-9]+')
                     AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(processed_at IS NOT NULL AND (CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(processed_at AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false)
), days AS (
  SELECT CAST(d AS DATE) AS "day" FROM range(DATE '2026-03-02', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
)
SELECT r.symbol, days."day" FROM alert_rules r CROSS JOIN days
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.data_type = 'stock-data' AND q.symbol = r.symbol
                  AND CAST(q."timestamp" AS DATE) = days."day")
