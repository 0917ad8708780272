-- Raw records a load refuses, with the first reason that applies.
SELECT * FROM (
  SELECT 'stock_data' AS table_name, kafka_topic, kafka_partition, kafka_offset,
    CASE WHEN length(symbol) > 10 THEN 'symbol_too_long'
         WHEN length(source) > 50 THEN 'source_too_long'
         WHEN length(kafka_topic) > 50 THEN 'topic_too_long'
         WHEN length(data_type) > 20 THEN 'data_type_too_long'
         WHEN "timestamp" IS NOT NULL AND NOT regexp_full_match("timestamp", '[0-9]+')
              AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL THEN 'bad_timestamp'
         WHEN processed_at IS NOT NULL AND (CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(processed_at AS TIMESTAMP) END) IS NULL THEN 'bad_processed_at'
         WHEN ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL THEN 'bad_ingested_at' END AS reason
  FROM (SELECT DISTINCT * FROM raw_quotes)
  UNION ALL
  SELECT 'stock_alerts', kafka_topic, kafka_partition, kafka_offset,
    CASE WHEN length(symbol) > 10 THEN 'symbol_too_long'
         WHEN length(alert_type) > 20 THEN 'alert_type_too_long'
         WHEN length(kafka_topic) > 50 THEN 'topic_too_long'
         WHEN length(data_type) > 20 THEN 'data_type_too_long'
         WHEN "timestamp" IS NOT NULL AND (CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST("timestamp" AS TIMESTAMP) END) IS NULL THEN 'bad_timestamp'
         WHEN ingested_at IS NOT NULL AND (CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(ingested_at AS TIMESTAMP) END) IS NULL THEN 'bad_ingested_at' END
  FROM (SELECT DISTINCT * FROM raw_alerts)
) WHERE reason IS NOT NULL
