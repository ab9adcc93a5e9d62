WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL), l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL), a AS (SELECT q.*, l.leverage AS lev, l.seq AS lseq FROM q LEFT JOIN l ON l.symbol = q.symbol AND l.record_ms <= q.record_ms QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY l.seq DESC NULLS LAST) = 1)
SELECT CASE translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'APPL' THEN 'appl' WHEN 'GOOGL' THEN 'googl' ELSE 'other' END AS route, CAST(count(*) AS BIGINT) AS quotes, CAST(count(lev) AS BIGINT) AS with_leverage,
       CAST(count(*) - count(lev) AS BIGINT) AS without_leverage FROM a GROUP BY 1
