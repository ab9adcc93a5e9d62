WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL), t AS (SELECT *, max(record_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms, record_ms // 30000 * 30000 AS startTime, record_ms // 30000 * 30000 + 30000 AS endTime FROM q), tl AS (SELECT *, endTime <= stream_ms - 86370000 AS late FROM t), l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL), latest AS (SELECT symbol, leverage FROM l QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1)
SELECT symbol, CAST(count(*) AS BIGINT) AS quotes, min(record_ms) AS first_ms, max(record_ms) AS last_ms, any_value(CASE translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'APPL' THEN 'appl' WHEN 'GOOGL' THEN 'googl' ELSE 'other' END) AS route,
       CAST(count(DISTINCT startTime) AS BIGINT) AS windows, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late,
       any_value(latest.leverage) AS leverage
FROM tl LEFT JOIN latest USING (symbol) GROUP BY symbol
