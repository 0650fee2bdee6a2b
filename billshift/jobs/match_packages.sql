-- Packages with a name containing SLC, case ignored.
SELECT DISTINCT package_id FROM package_names WHERE lower(name) LIKE '%slc%'
