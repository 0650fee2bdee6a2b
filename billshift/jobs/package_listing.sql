-- Smallest matching name per package (lower-cased first, then exact).
SELECT package_id, arg_min(name, lower(name) || chr(0) || name) AS name
FROM package_names WHERE lower(name) LIKE '%slc%'
GROUP BY package_id ORDER BY package_id
