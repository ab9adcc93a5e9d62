WITH u AS (SELECT DISTINCT * FROM window_updates), s AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY symbol, startTime ORDER BY seq DESC) = 1)
SELECT symbol, CAST(sum(count) AS BIGINT) AS count, epoch_ms(CAST({now_ms} - {minutes} * 60000 AS BIGINT)) AS start, epoch_ms(CAST({now_ms} AS BIGINT)) AS "end"
FROM s WHERE startTime BETWEEN {now_ms} - {minutes} * 60000 AND {now_ms} GROUP BY symbol
