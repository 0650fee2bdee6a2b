-- Ten largest outstanding balances.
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
oi AS (SELECT DISTINCT invoice_id, invoice_client_id AS client_id, currency, balance FROM un),
g AS (
  SELECT client_id, currency, CAST(sum(balance) AS DECIMAL(38,4)) AS balance FROM oi GROUP BY client_id, currency
)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, client_id, currency) AS INTEGER) AS rank, client_id, currency, balance
FROM g ORDER BY balance DESC, client_id, currency LIMIT 10
