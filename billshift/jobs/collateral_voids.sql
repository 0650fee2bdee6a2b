-- Links that lose their invoice without being unpaid links.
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
)
SELECT DISTINCT si.service_id, si.invoice_id
FROM service_invoices si
WHERE si.invoice_id IN (SELECT invoice_id FROM un)
  AND NOT EXISTS (SELECT 1 FROM un WHERE un.service_id = si.service_id AND un.invoice_id = si.invoice_id)
