WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL), t AS (SELECT *, max(record_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms, record_ms // 30000 * 30000 AS startTime, record_ms // 30000 * 30000 + 30000 AS endTime FROM q), tl AS (SELECT *, endTime <= stream_ms - 86370000 AS late FROM t)
SELECT seq, symbol, record_ms, stream_ms FROM tl WHERE late
