WITH p AS (SELECT request_id, received_ms, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM quote_requests),
t AS (SELECT *, json_type(j) AS jt, json_type(j, '$.symbol') AS st, json_extract_string(j, '$.symbol') AS sym,
             json_type(j, '$.tradeValue') AS vt, json_extract_string(j, '$.tradeValue') AS vs,
             json_type(j, '$.isoDateTime') AS tt, json_extract_string(j, '$.isoDateTime') AS ts FROM p),
c AS (SELECT *, CASE
  WHEN j IS NULL OR jt <> 'OBJECT' THEN 'bad_json'
  WHEN st IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
  WHEN NOT coalesce(vt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (vt = 'VARCHAR' AND regexp_full_match(vs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false) THEN 'bad_value'
  WHEN tt IS NOT NULL AND tt <> 'NULL' AND NOT (tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?Z')
       AND TRY_CAST(substr(ts, 1, 19) AS TIMESTAMP) IS NOT NULL) THEN 'bad_time' END AS reason FROM t)
SELECT request_id, sym AS symbol, CAST(vs AS DOUBLE) AS tradeValue,
       CASE WHEN tt = 'VARCHAR' THEN epoch_ms(CAST(substr(ts, 1, 19) AS TIMESTAMP))
            + CAST(rpad(coalesce(regexp_extract(ts, '\.([0-9]+)Z$', 1), ''), 3, '0')[1:3] AS BIGINT) END AS tradeTime,
       received_ms AS record_ms
FROM c WHERE reason IS NULL
