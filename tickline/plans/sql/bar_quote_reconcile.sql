-- Daily bar close against the day's range of live closes.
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
), s AS (
  SELECT * FROM q WHERE data_type = 'stock-data'
), bars AS (
  SELECT symbol, "date", close AS bar_close FROM (
    SELECT symbol, CAST("timestamp" AS DATE) AS "date", close,
           row_number() OVER (PARTITION BY symbol, CAST("timestamp" AS DATE)
                              ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn
    FROM s WHERE source = 'alpha_vantage_historical') WHERE rn = 1
), lv AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS "date", count(*) AS live_points,
         min(CASE WHEN NOT isnan(close) THEN close END) AS live_low,
         max(CASE WHEN NOT isnan(close) THEN close END) AS live_high
  FROM s WHERE source IS DISTINCT FROM 'alpha_vantage_historical' GROUP BY 1, 2
)
SELECT b.symbol, b."date", b.bar_close, l.live_points, l.live_low, l.live_high,
       CASE WHEN b.bar_close IS NULL OR l.live_low IS NULL OR l.live_high IS NULL THEN NULL
            ELSE b.bar_close >= l.live_low AND b.bar_close <= l.live_high END AS inside
FROM bars b JOIN lv l ON b.symbol = l.symbol AND b."date" = l."date"
WHERE b."date" IS NOT NULL
