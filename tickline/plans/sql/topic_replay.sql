-- Every quote and alert record once (copies of a record are identical rows).
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType, "key", "value"
FROM broker_messages
WHERE topic IN ('stock-data', 'stock-alerts')
