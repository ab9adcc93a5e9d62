WITH q AS (SELECT DISTINCT * FROM quote_log WHERE symbol IS NOT NULL AND tradeValue IS NOT NULL), l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL), a AS (SELECT q.*, l.leverage AS lev, l.seq AS lseq FROM q LEFT JOIN l ON l.symbol = q.symbol AND l.record_ms <= q.record_ms QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY l.seq DESC NULLS LAST) = 1)
SELECT seq, symbol, CASE WHEN lseq IS NOT NULL THEN 'deleted'
  WHEN symbol IN (SELECT symbol FROM l) THEN 'not_yet'
  WHEN translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN
       (SELECT translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FROM l) THEN 'case_variant'
  ELSE 'never' END AS reason
FROM a WHERE lev IS NULL
