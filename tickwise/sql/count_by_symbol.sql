WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL)
SELECT symbol, CAST(count(*) AS BIGINT) AS count FROM q GROUP BY symbol
