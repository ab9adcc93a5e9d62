WITH bad AS ({faulty_prices}),
q AS (SELECT DISTINCT seq, symbol, tradeValue, record_ms, record_ms >= {now_ms} // 86400000 * 86400000 AS today FROM quote_log
      WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL AND NOT isnan(tradeValue) AND record_ms <= {now_ms} AND seq NOT IN (SELECT seq FROM bad)),
l AS (SELECT DISTINCT seq, symbol, leverage FROM leverage_log WHERE record_ms <= {now_ms} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1),
p AS (SELECT symbol, arg_max(tradeValue, (record_ms, seq)) AS price, max(record_ms) AS price_ms,
             arg_max(tradeValue, (record_ms, seq)) FILTER (WHERE NOT today) AS previous_close,
             max(tradeValue) FILTER (WHERE today) AS high, min(tradeValue) FILTER (WHERE today) AS low FROM q GROUP BY symbol)
SELECT p.symbol, price, price_ms, previous_close, price - previous_close AS change, high, low, leverage FROM p LEFT JOIN l USING (symbol)
