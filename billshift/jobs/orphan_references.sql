-- Orphan rows and values per relation.
SELECT 'services.pricing_id' AS relation, count(*) AS orphan_rows, count(DISTINCT c.pricing_id) AS orphan_values
FROM services c WHERE c.pricing_id IS NOT NULL AND c.pricing_id NOT IN (SELECT id FROM package_pricing WHERE id IS NOT NULL)
UNION ALL
SELECT 'package_pricing.pricing_id' AS relation, count(*) AS orphan_rows, count(DISTINCT c.pricing_id) AS orphan_values
FROM package_pricing c WHERE c.pricing_id IS NOT NULL AND c.pricing_id NOT IN (SELECT id FROM pricings WHERE id IS NOT NULL)
UNION ALL
SELECT 'package_pricing.package_id' AS relation, count(*) AS orphan_rows, count(DISTINCT c.package_id) AS orphan_values
FROM package_pricing c WHERE c.package_id IS NOT NULL AND c.package_id NOT IN (SELECT package_id FROM package_names WHERE package_id IS NOT NULL)
UNION ALL
SELECT 'service_invoices.service_id' AS relation, count(*) AS orphan_rows, count(DISTINCT c.service_id) AS orphan_values
FROM service_invoices c WHERE c.service_id IS NOT NULL AND c.service_id NOT IN (SELECT id FROM services WHERE id IS NOT NULL)
UNION ALL
SELECT 'service_invoices.invoice_id' AS relation, count(*) AS orphan_rows, count(DISTINCT c.invoice_id) AS orphan_values
FROM service_invoices c WHERE c.invoice_id IS NOT NULL AND c.invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
UNION ALL
SELECT 'service_fields.service_id' AS relation, count(*) AS orphan_rows, count(DISTINCT c.service_id) AS orphan_values
FROM service_fields c WHERE c.service_id IS NOT NULL AND c.service_id NOT IN (SELECT id FROM services WHERE id IS NOT NULL)
