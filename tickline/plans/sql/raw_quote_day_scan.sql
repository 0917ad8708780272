-- One arrival day of the raw quote zone, repeats kept.
SELECT * FROM raw_quotes WHERE "year" = 2026 AND "month" = 3 AND "day" = 16
