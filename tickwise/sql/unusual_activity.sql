WITH q AS (SELECT DISTINCT seq, symbol, record_ms // 3600000 * 3600000 AS hour_ms FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL),
s AS (SELECT symbol, count(*) AS n FROM q GROUP BY symbol), h AS (SELECT hour_ms, count(*) AS n FROM q GROUP BY hour_ms),
c AS (SELECT symbol, hour_ms, count(*) AS n FROM q GROUP BY ALL),
e AS (SELECT s.symbol, h.hour_ms, coalesce(c.n, 0) AS quotes, s.n * h.n / (SELECT count(*) FROM q) AS expected
      FROM s CROSS JOIN h LEFT JOIN c ON c.symbol = s.symbol AND c.hour_ms = h.hour_ms)
SELECT symbol, hour_ms, quotes, expected, (quotes - expected) / sqrt(expected) AS score FROM e WHERE expected >= 5 AND abs((quotes - expected) / sqrt(expected)) >= 6
