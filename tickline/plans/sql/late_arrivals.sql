-- Live quotes landed under a later arrival day than their event day.
WITH d AS (
  SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, "timestamp", kafka_timestamp,
         "year", "month", "day" FROM raw_quotes
), t AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]+')
                 THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST("timestamp" AS BIGINT))
                 WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                 THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS et
  FROM d
)
SELECT make_date("year", "month", "day") AS arrival_date, CAST(et AS DATE) AS event_date,
       count(*) AS records,
       max(kafka_timestamp - CAST(epoch_ms(et) AS BIGINT)) AS max_delay_ms
FROM t
WHERE et IS NOT NULL AND make_date("year", "month", "day") <> CAST(et AS DATE)
GROUP BY 1, 2
