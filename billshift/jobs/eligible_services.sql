-- Eligible services on the given tables.
WITH pk AS (
  SELECT DISTINCT package_id FROM package_names
  WHERE lower(name) LIKE '%slc%' AND package_id <> 3
),
el AS (
  SELECT s.id AS service_id, s.client_id, pp.package_id, s.date_renews
  FROM services s JOIN package_pricing pp ON pp.id = s.pricing_id
  WHERE pp.package_id IN (SELECT package_id FROM pk) AND s.status = 'active'
    AND s.date_renews IS NOT NULL AND (s.date_canceled IS NULL OR s.date_canceled > TIMESTAMP '2026-07-01 00:00:00')
)
SELECT * FROM el
