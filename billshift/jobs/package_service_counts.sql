-- Services per package and status.
SELECT pp.package_id, s.status, count(*) AS services
FROM services s LEFT JOIN package_pricing pp ON pp.id = s.pricing_id
GROUP BY pp.package_id, s.status
