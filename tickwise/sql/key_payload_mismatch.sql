WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL)
SELECT seq, symbol, payload_symbol FROM q WHERE payload_symbol IS DISTINCT FROM symbol
