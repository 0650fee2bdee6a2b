-- Per selected package: eligible services and renewal range before and after the 7-day shift.
WITH pk AS (
  SELECT DISTINCT package_id FROM package_names
  WHERE lower(name) LIKE '%slc%' AND package_id <> 3
),
el AS (
  SELECT s.id AS service_id, pp.package_id, s.date_renews
  FROM services s JOIN package_pricing pp ON pp.id = s.pricing_id
  WHERE pp.package_id IN (SELECT package_id FROM pk) AND s.status = 'active'
    AND s.date_renews IS NOT NULL AND (s.date_canceled IS NULL OR s.date_canceled > TIMESTAMP '2026-07-01 00:00:00')
)
SELECT pk.package_id, count(el.service_id) AS services,
       min(el.date_renews) AS earliest_before, max(el.date_renews) AS latest_before,
       min(el.date_renews + INTERVAL 7 DAY) AS earliest_after, max(el.date_renews + INTERVAL 7 DAY) AS latest_after
FROM pk LEFT JOIN el USING (package_id)
GROUP BY pk.package_id
