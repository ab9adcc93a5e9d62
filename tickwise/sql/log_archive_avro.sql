SELECT DISTINCT * FROM quote_log
