WITH l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL),
r AS (SELECT request_id, symbol, requested_ms FROM read_requests WHERE kind = 'leverage'),
a AS (SELECT r.request_id, r.symbol, l.leverage FROM r JOIN l ON l.symbol = r.symbol AND l.record_ms <= r.requested_ms
      QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY l.seq DESC) = 1)
SELECT request_id, symbol, leverage FROM a WHERE leverage IS NOT NULL
