-- Server id fields read as numbers.
WITH sf AS (
  SELECT service_id, value, CASE WHEN value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(value, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) END AS server_number
  FROM service_fields WHERE key = 'server_id'
)
SELECT service_id, value, server_number FROM sf
