WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL), t AS (SELECT *, max(record_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms, record_ms // 30000 * 30000 AS startTime, record_ms // 30000 * 30000 + 30000 AS endTime FROM q), tl AS (SELECT *, endTime <= stream_ms - 86370000 AS late FROM t), w AS (SELECT symbol, startTime, count(*) AS n FROM tl WHERE NOT late GROUP BY ALL), r AS (SELECT request_id, symbol, requested_ms, requested_ms - CAST(past_minutes AS BIGINT) * 60000 AS f FROM read_requests WHERE kind = 'count' AND past_minutes IS NOT NULL)
SELECT r.request_id, any_value(r.symbol) AS symbol, CAST(sum(w.n) AS BIGINT) AS count, epoch_ms(any_value(r.f)) AS start, epoch_ms(any_value(r.requested_ms)) AS "end"
FROM r JOIN w ON w.symbol = r.symbol AND w.startTime BETWEEN r.f AND r.requested_ms AND w.startTime > r.requested_ms - 86400000
GROUP BY r.request_id
