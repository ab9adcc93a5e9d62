SELECT DISTINCT seq, CASE WHEN symbol IS NULL THEN 'null_key' ELSE 'null_value' END AS reason
FROM quote_log WHERE symbol IS NULL OR tradeValue IS NULL
