-- Moved dates, voided invoices and credits of an extension run, listed per client.
WITH names AS (SELECT package_id, min(name) AS name FROM package_names WHERE lang = 'en_us' GROUP BY package_id),
moved AS (
  SELECT s.client_id, list({'service_id': s.id, 'name': n.name, 'before_date': s.date_renews, 'after_date': run.date_renews} ORDER BY s.id) AS services
  FROM {extension_run} run JOIN services s ON s.id = run.id
  JOIN package_pricing pp ON pp.id = s.pricing_id LEFT JOIN names n ON n.package_id = pp.package_id
  WHERE run.date_renews IS DISTINCT FROM s.date_renews
  GROUP BY s.client_id
),
voided AS (
  SELECT client_id, list(id ORDER BY id) AS invoices FROM invoices
  WHERE id IN (SELECT invoice_id FROM {unpaid_renewals} u) GROUP BY client_id
),
sums AS (SELECT client_id, currency, CAST(sum(amount) AS DECIMAL(38,4)) AS amount FROM {refund_partial_payments} c GROUP BY client_id, currency),
credited AS (SELECT client_id, list({'currency': currency, 'amount': amount} ORDER BY currency) AS credits FROM sums GROUP BY client_id)
SELECT client_id, coalesce(services, []) AS services, coalesce(invoices, []) AS invoices, coalesce(credits, []) AS credits
FROM moved FULL JOIN voided USING (client_id) FULL JOIN credited USING (client_id)
