SELECT * FROM leverage_log
