-- Rows written per backed-up table (equal to the input).
SELECT 'pricings' AS table_name, count(*) AS rows FROM pricings
UNION ALL
SELECT 'package_names' AS table_name, count(*) AS rows FROM package_names
UNION ALL
SELECT 'package_pricing' AS table_name, count(*) AS rows FROM package_pricing
UNION ALL
SELECT 'services' AS table_name, count(*) AS rows FROM services
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS rows FROM invoices
UNION ALL
SELECT 'service_invoices' AS table_name, count(*) AS rows FROM service_invoices
UNION ALL
SELECT 'service_fields' AS table_name, count(*) AS rows FROM service_fields
UNION ALL
SELECT 'account_transactions' AS table_name, count(*) AS rows FROM account_transactions
