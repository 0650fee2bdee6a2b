-- Services after the unpaid repair and the shift.
WITH pk AS (
  SELECT DISTINCT package_id FROM package_names
  WHERE lower(name) LIKE '%slc%' AND package_id <> 3
),
un AS (
  SELECT si.service_id, si.invoice_id, s.client_id, i.total, i.paid,
         CAST(i.total - i.paid AS DECIMAL(19,4)) AS balance, i.currency,
         s.date_last_renewed, s.date_renews, pp.package_id, i.client_id AS invoice_client_id
  FROM service_invoices si
  JOIN services s ON s.id = si.service_id
  JOIN package_pricing pp ON pp.id = s.pricing_id
  JOIN invoices i ON i.id = si.invoice_id
  WHERE pp.package_id IN (SELECT package_id FROM pk) AND s.status = 'active'
    AND si.type = 'renewal' AND i.status = 'active' AND i.paid < i.total
),
s1 AS (
  SELECT s.id, s.client_id, s.pricing_id, s.status, s.date_added, s.date_last_renewed, CASE WHEN s.id IN (SELECT service_id FROM un) AND s.date_last_renewed IS NOT NULL
              THEN s.date_last_renewed ELSE s.date_renews END AS date_renews, s.date_canceled
  FROM services s
),
el1 AS (
  SELECT s.id AS service_id, s.client_id, pp.package_id, s.date_renews
  FROM s1 s JOIN package_pricing pp ON pp.id = s.pricing_id
  WHERE pp.package_id IN (SELECT package_id FROM pk) AND s.status = 'active'
    AND s.date_renews IS NOT NULL AND (s.date_canceled IS NULL OR s.date_canceled > TIMESTAMP '2026-07-01 00:00:00')
),
s3 AS (
  SELECT s.id, s.client_id, s.pricing_id, s.status, s.date_added, s.date_last_renewed, CASE WHEN s.id IN (SELECT service_id FROM el1) THEN s.date_renews + INTERVAL 7 DAY ELSE s.date_renews END AS date_renews, s.date_canceled
  FROM s1 s
)
SELECT id, client_id, pricing_id, status, date_added, date_last_renewed, date_renews, date_canceled FROM s3
