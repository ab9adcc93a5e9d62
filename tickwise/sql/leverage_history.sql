WITH l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL), latest AS (SELECT symbol, leverage FROM l QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1), pts AS (SELECT DISTINCT symbol, record_ms FROM l),
st AS (SELECT p.symbol, p.record_ms, l.leverage AS v FROM pts p JOIN l ON l.symbol = p.symbol AND l.record_ms <= p.record_ms
       QUALIFY row_number() OVER (PARTITION BY p.symbol, p.record_ms ORDER BY l.seq DESC) = 1),
ch AS (SELECT *, lag(v) OVER (PARTITION BY symbol ORDER BY record_ms) AS pv,
              row_number() OVER (PARTITION BY symbol ORDER BY record_ms) AS rn FROM st),
c AS (SELECT symbol, record_ms, v FROM ch WHERE (rn = 1 AND v IS NOT NULL) OR (rn > 1 AND v IS DISTINCT FROM pv))
SELECT symbol, v AS leverage, record_ms AS valid_from_ms, lead(record_ms) OVER (PARTITION BY symbol ORDER BY record_ms) AS valid_to_ms
FROM c QUALIFY v IS NOT NULL
