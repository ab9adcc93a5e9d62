WITH l AS (SELECT DISTINCT * FROM leverage_log WHERE symbol IS NOT NULL),
latest AS (SELECT symbol, leverage FROM l QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1)
SELECT symbol, leverage FROM latest WHERE leverage IS NOT NULL
