-- Values sent at two or more distinct offsets of one topic partition.
SELECT topic, "partition", decode("value") AS value_text, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT DISTINCT topic, "partition", "offset", "value" FROM broker_messages
      WHERE topic IN ('stock-data', 'stock-alerts') AND "value" IS NOT NULL)
GROUP BY topic, "partition", "value"
HAVING count(*) >= 2
