WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL), l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL), latest AS (SELECT symbol, leverage FROM l QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1)
SELECT q.seq, q.symbol, q.tradeValue, q.tradeTime, latest.leverage FROM q LEFT JOIN latest USING (symbol)
