WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL)
SELECT CASE translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'APPL' THEN 'appl' WHEN 'GOOGL' THEN 'googl' ELSE 'other' END AS route, CAST(count(*) AS BIGINT) AS count FROM q GROUP BY 1
