-- Polls whose symbol equals a watchlist entry exactly.
SELECT poll_id, symbol, polled_at FROM quote_polls
WHERE symbol IN ('QRLX', 'WBFI', 'MFLW', 'qrlx', 'QRLX ')
