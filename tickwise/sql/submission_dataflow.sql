WITH q AS ({accepted_quotes}), l AS ({accepted_leverage}),
a AS (SELECT q.*, l.leverage FROM q LEFT JOIN l ON l.symbol = q.symbol AND l.record_ms <= q.record_ms
      QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY l.record_ms DESC NULLS LAST, l.request_id DESC) = 1)
SELECT request_id, symbol, tradeValue, tradeTime, leverage,
       CASE translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'APPL' THEN 'appl' WHEN 'GOOGL' THEN 'googl' ELSE 'other' END AS route FROM a
