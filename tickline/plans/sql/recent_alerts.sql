-- Loaded alerts of the seven days before 2026-03-30, newest first.
WITH a AS (
  SELECT symbol, alert_type, current_price, threshold, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS "timestamp",
    kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
    CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END AS ingested_at, data_type, "year", "month", "day"
  FROM (SELECT DISTINCT * FROM raw_alerts)
  WHERE NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(alert_type) > 20, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false)
)
SELECT symbol, alert_type, current_price, threshold, "timestamp",
       CASE WHEN ((current_price) - (threshold)) / NULLIF(threshold, 0) * 100 IS NULL THEN NULL WHEN isnan(((current_price) - (threshold)) / NULLIF(threshold, 0) * 100) OR isinf(((current_price) - (threshold)) / NULLIF(threshold, 0) * 100) THEN ((current_price) - (threshold)) / NULLIF(threshold, 0) * 100 ELSE CAST(round(CAST(CAST(((current_price) - (threshold)) / NULLIF(threshold, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS threshold_deviation_pct
FROM a WHERE "timestamp" >= TIMESTAMP '2026-03-30 00:00:00' - INTERVAL 7 DAY
ORDER BY "timestamp" DESC
