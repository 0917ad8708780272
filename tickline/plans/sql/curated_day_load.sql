-- One-day load of 2026-03-16: status, loaded and refused records per table.
WITH q AS (SELECT DISTINCT * FROM raw_quotes WHERE "year" = 2026 AND "month" = 3 AND "day" = 16),
a AS (SELECT DISTINCT * FROM raw_alerts WHERE "year" = 2026 AND "month" = 3 AND "day" = 16)
SELECT 'stock_data' AS table_name, DATE '2026-03-16' AS "day",
       CASE WHEN count(*) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       count(*) FILTER (WHERE NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(source) > 50, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '[0-9]+')
                     AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(processed_at IS NOT NULL AND (CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(processed_at AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false)) AS rows_loaded,
       count(*) FILTER (WHERE NOT (NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(source) > 50, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '[0-9]+')
                     AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(processed_at IS NOT NULL AND (CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(processed_at AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false))) AS rows_rejected
FROM q
UNION ALL
SELECT 'stock_alerts', DATE '2026-03-16',
       CASE WHEN count(*) = 0 THEN 'empty' ELSE 'loaded' END,
       count(*) FILTER (WHERE NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(alert_type) > 20, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false)),
       count(*) FILTER (WHERE NOT (NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(alert_type) > 20, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false)))
FROM a
