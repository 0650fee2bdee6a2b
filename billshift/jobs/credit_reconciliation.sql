-- Partly paid invoices the unpaid repair voids, against the credits granted once per invoice and once per link.
WITH pk AS (
  SELECT DISTINCT package_id FROM package_names
  WHERE lower(name) LIKE '%slc%' AND package_id <> 3
),
un AS (
  SELECT si.service_id, si.invoice_id, s.client_id, i.paid, i.currency
  FROM service_invoices si
  JOIN services s ON s.id = si.service_id
  JOIN package_pricing pp ON pp.id = s.pricing_id
  JOIN invoices i ON i.id = si.invoice_id
  WHERE pp.package_id IN (SELECT package_id FROM pk) AND s.status = 'active'
    AND si.type = 'renewal' AND i.status = 'active' AND i.paid < i.total AND i.paid > 0
),
inv AS (SELECT DISTINCT invoice_id, paid FROM un),
once AS (SELECT invoice_id, paid FROM un GROUP BY invoice_id, paid, currency)
SELECT (SELECT count(*) FROM inv) AS invoices,
       CAST(coalesce((SELECT sum(paid) FROM inv), 0) AS DECIMAL(38,4)) AS paid,
       (SELECT count(*) FROM once) AS credits,
       CAST(coalesce((SELECT sum(paid) FROM once), 0) AS DECIMAL(38,4)) AS credited,
       (SELECT count(*) FROM un) AS link_credits,
       CAST(coalesce((SELECT sum(paid) FROM un), 0) AS DECIMAL(38,4)) AS link_credited,
       CAST(coalesce((SELECT sum(paid) FROM un), 0) - coalesce((SELECT sum(paid) FROM inv), 0) AS DECIMAL(38,4)) AS over_credit
