WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL)
SELECT seq, symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY seq) AS BIGINT) AS count FROM q
