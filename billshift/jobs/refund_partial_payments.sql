-- One credit per partly paid unpaid invoice; ids lie above the largest ledger id by one and the invoice id.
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
cr AS (
  SELECT invoice_id, arg_min(client_id, service_id) AS client_id, paid AS amount, currency
  FROM un WHERE paid > 0 GROUP BY invoice_id, paid, currency
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM account_transactions) + 1 + invoice_id AS BIGINT) AS id,
       client_id, amount, currency, 'other' AS type, CAST(4 AS INTEGER) AS transaction_type_id, 'approved' AS status, TIMESTAMP '2026-07-01 00:00:00' AS date_added
FROM cr
