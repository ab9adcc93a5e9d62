WITH r AS (SELECT request_id, symbol, requested_ms, requested_ms - CAST(past_minutes AS BIGINT) * 60000 AS f FROM read_requests WHERE kind = 'count' AND past_minutes IS NOT NULL), u AS (SELECT DISTINCT * FROM window_updates), j AS (SELECT r.request_id, u.* FROM r JOIN u ON u.symbol = r.symbol AND u.record_ms <= r.requested_ms AND u.startTime BETWEEN r.f AND r.requested_ms AND u.startTime > r.requested_ms - 86400000 QUALIFY row_number() OVER (PARTITION BY r.request_id, u.startTime ORDER BY u.seq DESC) = 1)
SELECT request_id, symbol, startTime, endTime, count FROM j
