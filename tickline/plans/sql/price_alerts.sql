-- An alert for each distinct landed quote whose close breaks its symbol's rule.
SELECT * FROM (
  SELECT kafka_topic, kafka_partition, kafka_offset, q.symbol, CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close > r.high THEN 'HIGH_PRICE'
            WHEN close IS NOT NULL AND NOT isnan(close) AND close < r.low THEN 'LOW_PRICE' END AS alert_type,
         close AS current_price,
         CASE WHEN close IS NOT NULL AND NOT isnan(close) AND close > r.high THEN r.high
              WHEN close IS NOT NULL AND NOT isnan(close) AND close < r.low THEN r.low END AS threshold,
         CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(processed_at AS TIMESTAMP) END AS "timestamp"
  FROM (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, symbol, close, processed_at
        FROM raw_quotes) q
  JOIN alert_rules r ON r.symbol = q.symbol
) WHERE alert_type IS NOT NULL
