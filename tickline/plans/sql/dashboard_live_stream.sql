-- Final state of the running price metrics: as price_metrics.
WITH k AS (
  SELECT * FROM (
    SELECT kafka_topic, kafka_partition, kafka_offset, symbol, close,
      CASE WHEN regexp_full_match("timestamp", '[0-9]+')
         THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST("timestamp" AS BIGINT))
         ELSE coalesce(CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(TRY_CAST("date" AS DATE) AS TIMESTAMP) END) END AS et
    FROM (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, symbol, "timestamp", "date", close
          FROM raw_quotes))
  WHERE et IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY et, kafka_partition, kafka_offset) AS rf,
         row_number() OVER (PARTITION BY symbol ORDER BY et DESC, kafka_partition DESC, kafka_offset DESC) AS rl
  FROM k
), m AS (
  SELECT symbol, count(*) AS data_points, max(CASE WHEN rf = 1 THEN close END) AS start_price,
         max(CASE WHEN rl = 1 THEN close END) AS current_price
  FROM r GROUP BY symbol
), p AS (
  SELECT *, CASE WHEN start_price IS NULL OR current_price IS NULL THEN NULL
                 WHEN isnan(start_price) OR isnan(current_price) THEN CAST('NaN' AS DOUBLE)
                 WHEN start_price = 0 THEN 0.0
                 ELSE (current_price - start_price) / start_price * 100 END AS pct_change
  FROM m
), metrics AS (
  SELECT symbol, data_points, start_price, current_price, pct_change,
         CASE WHEN isnan(pct_change) THEN 'gray' WHEN pct_change > 0 THEN 'green'
              WHEN pct_change < 0 THEN 'red' ELSE 'gray' END AS direction
  FROM p
)
SELECT * FROM metrics
