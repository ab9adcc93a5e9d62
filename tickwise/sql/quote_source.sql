SELECT * FROM quote_log
