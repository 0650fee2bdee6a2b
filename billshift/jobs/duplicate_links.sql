-- Link rows recorded more than once.
SELECT service_id, invoice_id, type, count(*) AS copies
FROM service_invoices GROUP BY service_id, invoice_id, type HAVING count(*) >= 2
