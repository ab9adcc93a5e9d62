WITH u AS (SELECT DISTINCT * FROM window_updates), s AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY symbol, startTime ORDER BY seq DESC) = 1)
SELECT symbol, CAST(sum(count) AS BIGINT) AS count, CAST({from_ms} AS BIGINT) AS start_ms, CAST({to_ms} AS BIGINT) AS end_ms
FROM s WHERE startTime BETWEEN {from_ms} AND {to_ms} GROUP BY symbol
