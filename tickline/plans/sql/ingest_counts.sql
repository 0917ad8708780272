-- Distinct landed records per kind and symbol across both zones.
SELECT data_type, symbol, count(*) AS records
FROM (
  SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, data_type, symbol FROM raw_quotes
  UNION
  SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, data_type, symbol FROM raw_alerts
)
GROUP BY data_type, symbol
