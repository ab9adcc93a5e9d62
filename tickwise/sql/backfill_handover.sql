WITH q AS (SELECT DISTINCT seq, symbol FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL),
middle AS (SELECT (min(seq) + max(seq)) // 2 AS cut_seq FROM quote_log)
SELECT symbol, count(*) FILTER (WHERE seq < cut_seq) AS history, count(*) AS count FROM q, middle GROUP BY symbol
