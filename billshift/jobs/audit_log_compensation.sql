-- Audit trail of the compensation run.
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
sc2 AS (
  SELECT s.id, s.client_id, s.pricing_id, s.status, s.date_added, s.date_last_renewed, CASE WHEN s.id IN (SELECT service_id FROM sc) THEN s.date_renews + INTERVAL 7 DAY ELSE s.date_renews END AS date_renews, s.date_canceled
  FROM services s
)
SELECT 'SHIFT' AS event, sc.service_id, NULL::BIGINT AS invoice_id, NULL::BIGINT AS package_id,
       sc.date_renews AS before_date, sc2.date_renews AS after_date
FROM sc JOIN sc2 ON sc2.id = sc.service_id
