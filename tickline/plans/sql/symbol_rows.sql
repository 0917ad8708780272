-- Every distinct landed record of one symbol, matched exactly.
SELECT DISTINCT * FROM raw_quotes WHERE symbol = 'QRLX'
