WITH p AS (SELECT request_id, received_ms, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM leverage_requests),
t AS (SELECT *, json_type(j) AS jt, json_type(j, '$.symbol') AS st, json_extract_string(j, '$.symbol') AS sym,
             json_type(j, '$.leverage') AS vt, json_extract_string(j, '$.leverage') AS vs FROM p),
c AS (SELECT *, CASE
  WHEN j IS NULL OR jt <> 'OBJECT' THEN 'bad_json'
  WHEN st IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
  WHEN NOT coalesce(vt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (vt = 'VARCHAR' AND regexp_full_match(vs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false) THEN 'bad_value' END AS reason FROM t)
SELECT request_id, sym AS symbol, CAST(vs AS DOUBLE) AS leverage, received_ms AS record_ms FROM c WHERE reason IS NULL
