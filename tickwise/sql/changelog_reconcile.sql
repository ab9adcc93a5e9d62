WITH t AS (SELECT symbol, count AS total FROM (SELECT DISTINCT * FROM total_updates)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1), u AS (SELECT DISTINCT * FROM window_updates), s AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY symbol, startTime ORDER BY seq DESC) = 1),
w AS (SELECT symbol, CAST(sum(count) AS BIGINT) AS windowed FROM s GROUP BY symbol)
SELECT coalesce(t.symbol, w.symbol) AS symbol, t.total, w.windowed, t.total - w.windowed AS difference
FROM t FULL OUTER JOIN w ON t.symbol = w.symbol
