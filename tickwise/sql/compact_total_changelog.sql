SELECT symbol, count FROM (SELECT DISTINCT * FROM total_updates)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1
