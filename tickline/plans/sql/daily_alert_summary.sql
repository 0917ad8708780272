-- Per ruled symbol and event date: quotes and high and low alerts.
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
)
SELECT k.symbol, CAST(et AS DATE) AS trade_date, count(*) AS quotes,
       count(*) FILTER (WHERE CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close > r.high THEN 'HIGH_PRICE'
            WHEN close IS NOT NULL AND NOT isnan(close) AND close < r.low THEN 'LOW_PRICE' END = 'HIGH_PRICE') AS high_alerts,
       count(*) FILTER (WHERE CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close > r.high THEN 'HIGH_PRICE'
            WHEN close IS NOT NULL AND NOT isnan(close) AND close < r.low THEN 'LOW_PRICE' END = 'LOW_PRICE') AS low_alerts,
       (count(*) FILTER (WHERE CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close > r.high THEN 'HIGH_PRICE'
            WHEN close IS NOT NULL AND NOT isnan(close) AND close < r.low THEN 'LOW_PRICE' END IS NOT NULL)) / count(*) AS alert_share
FROM k JOIN alert_rules r ON r.symbol = k.symbol
GROUP BY 1, 2
