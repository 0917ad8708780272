-- Load report for every day of March 2026, days without raw rows included.
WITH days AS (
  SELECT CAST(d AS DATE) AS "day" FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)
), q AS (
  SELECT make_date("year", "month", "day") AS "day", count(*) AS records,
         count(*) FILTER (WHERE NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(source) > 50, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '[0-9]+')
                     AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(processed_at IS NOT NULL AND (CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(processed_at AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false)) AS loadable
  FROM (SELECT DISTINCT * FROM raw_quotes) GROUP BY 1
), a AS (
  SELECT make_date("year", "month", "day") AS "day", count(*) AS records,
         count(*) FILTER (WHERE NOT coalesce(length(symbol) > 10, false)
    AND NOT coalesce(length(alert_type) > 20, false)
    AND NOT coalesce(length(kafka_topic) > 50, false)
    AND NOT coalesce(length(data_type) > 20, false)
    AND NOT coalesce("timestamp" IS NOT NULL AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL, false)
    AND NOT coalesce(ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL, false)) AS loadable
  FROM (SELECT DISTINCT * FROM raw_alerts) GROUP BY 1
)
SELECT days."day",
       CASE WHEN coalesce(q.records, 0) = 0 THEN 'empty' ELSE 'loaded' END AS quotes_status,
       CASE WHEN coalesce(a.records, 0) = 0 THEN 'empty' ELSE 'loaded' END AS alerts_status,
       coalesce(q.loadable, 0) AS quotes_rows, coalesce(a.loadable, 0) AS alerts_rows,
       true AS succeeded
FROM days LEFT JOIN q ON q."day" = days."day" LEFT JOIN a ON a."day" = days."day"
