-- Credits per client and currency in both credit modes.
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
once AS (
  SELECT arg_min(client_id, service_id) AS client_id, currency, paid FROM un WHERE paid > 0 GROUP BY invoice_id, paid, currency
),
k AS (
  SELECT client_id, currency, 1 AS c1, paid AS a1, 0 AS c2, CAST(0 AS DECIMAL(19,4)) AS a2 FROM once
  UNION ALL
  SELECT client_id, currency, 0, CAST(0 AS DECIMAL(19,4)), 1, paid FROM un WHERE paid > 0
)
SELECT client_id, currency, CAST(sum(c1) AS BIGINT) AS credits, CAST(sum(a1) AS DECIMAL(38,4)) AS amount,
       CAST(sum(c2) AS BIGINT) AS link_credits, CAST(sum(a2) AS DECIMAL(38,4)) AS link_amount
FROM k GROUP BY client_id, currency
