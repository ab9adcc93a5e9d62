WITH q AS ({accepted_quotes}), l AS ({accepted_leverage}),
r AS (SELECT *, requested_ms - CAST(past_minutes AS BIGINT) * 60000 AS start_ms FROM read_requests),
c AS (SELECT r.request_id, count(*) AS n FROM r JOIN q ON q.symbol = r.symbol AND q.record_ms <= requested_ms
        AND q.record_ms // 30000 * 30000 >= start_ms AND q.record_ms // 30000 * 30000 > requested_ms - 86400000 WHERE kind = 'count' GROUP BY 1),
v AS (SELECT r.request_id, arg_max(l.leverage, (l.record_ms, l.request_id)) AS leverage FROM r JOIN l ON l.symbol = r.symbol AND l.record_ms <= requested_ms WHERE kind = 'leverage' GROUP BY 1),
t AS (SELECT r.*, n, leverage, CASE WHEN kind = 'count' AND past_minutes IS NULL THEN 400 WHEN n IS NULL AND leverage IS NULL THEN 204 ELSE 200 END AS status
      FROM r LEFT JOIN c USING (request_id) LEFT JOIN v USING (request_id) WHERE kind IN ('count', 'leverage')),
i AS (SELECT *, CAST(to_json(symbol) AS VARCHAR) AS s, [replace(strftime(epoch_ms(x), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') FOR x IN [start_ms, requested_ms]] AS span FROM t)
SELECT request_id, status, CASE WHEN status <> 200 THEN NULL WHEN kind = 'leverage' THEN '{{"symbol":' || s || ',"leverage":' || CAST(leverage AS VARCHAR) || '}}'
       ELSE '{{"symbol":' || s || ',"count":' || n || ',"start":"' || span[1] || '","end":"' || span[2] || '"}}' END AS body FROM i
