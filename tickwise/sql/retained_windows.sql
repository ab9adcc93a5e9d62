WITH u AS (SELECT DISTINCT * FROM window_updates), s AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY symbol, startTime ORDER BY seq DESC) = 1)
SELECT symbol, startTime, endTime, count FROM s WHERE startTime > (SELECT max(record_ms) FROM window_updates) - 86400000
