-- Every bill held against every past extension.
WITH past AS (
  SELECT run_id, CAST(started_at AS DATE) AS began, coalesce(nullif(keyword, ''), 'SLC') AS search, exclude_ids
  FROM runs WHERE mode = 'extend' AND run_id IN (SELECT run_id FROM run_commits WHERE table_name = 'audit_log')
),
chosen AS (
  SELECT DISTINCT run_id, package_id FROM past JOIN package_names ON lower(name) LIKE '%' || lower(search) || '%'
  WHERE NOT coalesce(list_contains(exclude_ids, package_id), false)
),
bills AS (
  SELECT c.period_start, c.date_paid IS NULL OR c.date_paid > c.period_start + 7 AS late, pp.package_id
  FROM (SELECT DISTINCT * FROM renewal_cycles) c
  LEFT JOIN services s ON s.id = c.service_id LEFT JOIN package_pricing pp ON pp.id = s.pricing_id
),
held AS (
  SELECT p.run_id, b.late, b.period_start >= p.began AS after, c.run_id IS NOT NULL AS own
  FROM past p JOIN bills b ON b.period_start >= p.began - 90 AND b.period_start < p.began + 90
  LEFT JOIN chosen c ON c.run_id = p.run_id AND c.package_id = b.package_id
)
SELECT p.run_id,
       count(*) FILTER (own AND NOT after) AS bills_before, count(*) FILTER (own AND NOT after AND late) AS late_before,
       count(*) FILTER (own AND after) AS bills_after, count(*) FILTER (own AND after AND late) AS late_after,
       count(*) FILTER (NOT own AND NOT after) AS others_before, count(*) FILTER (NOT own AND NOT after AND late) AS others_late_before,
       count(*) FILTER (NOT own AND after) AS others_after, count(*) FILTER (NOT own AND after AND late) AS others_late_after
FROM past p LEFT JOIN held h ON h.run_id = p.run_id GROUP BY p.run_id
