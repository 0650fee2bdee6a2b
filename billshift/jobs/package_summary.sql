-- Matched ids as an ascending list, and their count.
WITH pkc AS (
  SELECT DISTINCT package_id FROM package_names WHERE lower(name) LIKE '%slc%'
)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE string_agg(CAST(package_id AS VARCHAR), ',' ORDER BY package_id) END AS package_ids,
       count(*) AS package_count
FROM pkc
