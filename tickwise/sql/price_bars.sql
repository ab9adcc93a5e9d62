WITH bad AS ({faulty_prices}),
q AS (SELECT DISTINCT seq, symbol, tradeValue, record_ms FROM quote_log
      WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL AND NOT isnan(tradeValue) AND seq NOT IN (SELECT seq FROM bad))
SELECT symbol, record_ms // 30000 * 30000 AS startTime, record_ms // 30000 * 30000 + 30000 AS endTime,
       arg_min(tradeValue, (record_ms, seq)) AS open, max(tradeValue) AS high, min(tradeValue) AS low, arg_max(tradeValue, (record_ms, seq)) AS close, count(*) AS count
FROM q GROUP BY 1, 2, 3
