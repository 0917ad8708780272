-- Landed alerts newest first with colour classes.
SELECT symbol, alert_type, current_price, threshold,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS "timestamp",
       CASE WHEN alert_type = 'HIGH_PRICE' THEN 'red' WHEN alert_type = 'LOW_PRICE' THEN 'blue'
            ELSE 'yellow' END AS color,
       kafka_partition, kafka_offset
FROM (SELECT DISTINCT * FROM raw_alerts)
ORDER BY 5 DESC NULLS LAST
