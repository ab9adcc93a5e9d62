WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL)
SELECT seq, symbol, tradeValue, tradeTime, CAST(NULL AS DOUBLE) AS leverage FROM q
