-- Compensation scope with English names, server order.
WITH pkc AS (
  SELECT DISTINCT package_id FROM package_names WHERE lower(name) LIKE '%slc%'
),
sf AS (
  SELECT service_id, value, CASE WHEN value IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(value, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) END AS server_number
  FROM service_fields WHERE key = 'server_id'
),
sc AS (
  SELECT f.service_id, f.value AS server_id, f.server_number, s.date_renews, pp.package_id
  FROM sf f JOIN services s ON s.id = f.service_id JOIN package_pricing pp ON pp.id = s.pricing_id
  WHERE pp.package_id IN (SELECT package_id FROM pkc) AND s.status = 'active'
    AND f.server_number BETWEEN 10 AND 20
),
en AS (SELECT package_id, name FROM package_names WHERE lang = 'en_us')
SELECT sc.service_id, en.name, sc.server_id, sc.date_renews
FROM sc JOIN en USING (package_id) ORDER BY sc.server_number, sc.service_id
