-- Event time: epoch digits, else ISO date-time text, else midnight of the bare date.
SELECT kafka_topic, kafka_partition, kafka_offset, "timestamp", "date",
  CASE WHEN regexp_full_match("timestamp", '[0-9]+')
       THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST("timestamp" AS BIGINT))
       ELSE coalesce(
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END,
         CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_CAST("date" AS DATE) AS TIMESTAMP) END)
  END AS event_time
FROM (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, "timestamp", "date" FROM raw_quotes)
