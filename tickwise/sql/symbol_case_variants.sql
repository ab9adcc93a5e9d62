WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL), c AS (SELECT symbol, upper(symbol) AS folded, CAST(count(*) AS BIGINT) AS quotes FROM q GROUP BY symbol)
SELECT folded, symbol, quotes FROM c QUALIFY count(*) OVER (PARTITION BY folded) > 1
