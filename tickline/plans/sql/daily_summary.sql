-- Per symbol and trade date: min open, max high, min low, max close, volume, count, change.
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
)
SELECT symbol, CAST("timestamp" AS DATE) AS trade_date, min(open) AS day_open, max(high) AS day_high,
       min(low) AS day_low, max(close) AS day_close, CAST(sum(volume) AS BIGINT) AS total_volume,
       count(*) AS data_points, CASE WHEN ((max(close)) - (min(open))) / NULLIF(min(open), 0) * 100 IS NULL THEN NULL WHEN isnan(((max(close)) - (min(open))) / NULLIF(min(open), 0) * 100) OR isinf(((max(close)) - (min(open))) / NULLIF(min(open), 0) * 100) THEN ((max(close)) - (min(open))) / NULLIF(min(open), 0) * 100 ELSE CAST(round(CAST(CAST(((max(close)) - (min(open))) / NULLIF(min(open), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS daily_change_pct
FROM q WHERE data_type = 'stock-data'
GROUP BY 1, 2
ORDER BY symbol NULLS FIRST, trade_date DESC
