SELECT 'quote_log' AS log, seq, CAST(count(*) AS BIGINT) AS copies FROM quote_log GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'leverage_log', seq, CAST(count(*) AS BIGINT) FROM leverage_log GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'window_updates', seq, CAST(count(*) AS BIGINT) FROM window_updates GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'total_updates', seq, CAST(count(*) AS BIGINT) FROM total_updates GROUP BY seq HAVING count(*) > 1
