-- Matched packages minus package 3.
WITH pk AS (
  SELECT DISTINCT package_id FROM package_names
  WHERE lower(name) LIKE '%slc%' AND package_id <> 3
)
SELECT package_id FROM pk
