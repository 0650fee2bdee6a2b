-- Daily billing totals per currency.
SELECT CAST(date_billed AS DATE) AS bill_date, currency, count(*) AS invoices,
       CAST(sum(total) AS DECIMAL(38,4)) AS total, CAST(sum(paid) AS DECIMAL(38,4)) AS paid,
       count(*) FILTER (WHERE status = 'active' AND paid < total) AS open_invoices
FROM invoices GROUP BY CAST(date_billed AS DATE), currency
