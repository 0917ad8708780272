-- Sorted distinct non-null symbols as stored.
SELECT DISTINCT symbol FROM raw_quotes WHERE symbol IS NOT NULL ORDER BY symbol
