WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL),
l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL),
a AS (SELECT q.*, l.leverage AS lev FROM q LEFT JOIN l ON l.symbol = q.symbol AND l.record_ms <= q.record_ms
      QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY l.seq DESC NULLS LAST) = 1)
SELECT seq, symbol, tradeValue, tradeTime, lev AS leverage FROM a
