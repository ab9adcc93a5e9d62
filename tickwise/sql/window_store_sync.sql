WITH u AS (SELECT DISTINCT * FROM window_updates)
SELECT symbol, startTime, endTime, count FROM u QUALIFY row_number() OVER (PARTITION BY symbol, startTime ORDER BY seq DESC) = 1
