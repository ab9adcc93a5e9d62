WITH a AS (SELECT 'quote_requests' AS log, r.* FROM quote_requests r WHERE request_id IN (SELECT request_id FROM ({accepted_quotes}))
           UNION ALL SELECT 'gateway_requests', r.* FROM gateway_requests r WHERE request_id IN (SELECT request_id FROM ({accepted_gateway}))),
p AS (SELECT *, lag(request_id) OVER w AS retry_of, received_ms - lag(received_ms) OVER w AS delay_ms FROM a
      WINDOW w AS (PARTITION BY log, body ORDER BY received_ms, request_id))
SELECT log, request_id, retry_of, delay_ms FROM p WHERE delay_ms <= 60000
