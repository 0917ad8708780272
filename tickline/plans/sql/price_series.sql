-- Every record's event time and close, ordered per symbol.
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
SELECT symbol, et AS "timestamp", close AS price, kafka_partition, kafka_offset FROM k
ORDER BY symbol, et, kafka_partition, kafka_offset
