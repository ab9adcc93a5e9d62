WITH q AS (SELECT DISTINCT seq, symbol, tradeValue FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL AND NOT isnan(tradeValue)),
m AS (SELECT symbol, quantile_disc(tradeValue, 0.5) AS median FROM q WHERE tradeValue > 0 GROUP BY symbol),
p AS (SELECT q.*, CASE WHEN tradeValue = 0 THEN 'zero' WHEN tradeValue < 0 THEN 'negative' WHEN tradeValue >= 500000 * median THEN 'too_high' END AS problem
      FROM q LEFT JOIN m USING (symbol))
SELECT seq, symbol, tradeValue, problem FROM p WHERE problem IS NOT NULL
