-- Services with every eligible renewal shifted by 7 days.
WITH pk AS (
  SELECT DISTINCT package_id FROM package_names
  WHERE lower(name) LIKE '%slc%' AND package_id <> 3
),
el AS (
  SELECT s.id AS service_id, s.client_id, pp.package_id, s.date_renews
  FROM services s JOIN package_pricing pp ON pp.id = s.pricing_id
  WHERE pp.package_id IN (SELECT package_id FROM pk) AND s.status = 'active'
    AND s.date_renews IS NOT NULL AND (s.date_canceled IS NULL OR s.date_canceled > TIMESTAMP '2026-07-01 00:00:00')
),
s3 AS (
  SELECT s.id, s.client_id, s.pricing_id, s.status, s.date_added, s.date_last_renewed, CASE WHEN s.id IN (SELECT service_id FROM el) THEN s.date_renews + INTERVAL 7 DAY ELSE s.date_renews END AS date_renews, s.date_canceled
  FROM services s
)
SELECT id, client_id, pricing_id, status, date_added, date_last_renewed, date_renews, date_canceled FROM s3
