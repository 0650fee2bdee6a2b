-- The services of every valid request, joined to each other.
WITH valid AS (
  SELECT DISTINCT r.request_id, r.mode, r.days, r.server_min, r.server_max, coalesce(r.exclude_ids, []) AS excluded,
         lower(coalesce(nullif(r.keyword, ''), 'SLC')) AS keyword
  FROM adjust_requests r JOIN {request_validation} v ON v.request_id = r.request_id WHERE v.valid
),
selected AS (
  SELECT DISTINCT v.request_id, p.package_id FROM valid v JOIN package_names p ON lower(p.name) LIKE '%' || v.keyword || '%'
  WHERE v.mode <> 'extend' OR NOT list_contains(v.excluded, p.package_id)
),
found AS (
  SELECT v.request_id, s.id, s.date_canceled, v.mode, v.server_min, v.server_max FROM selected c JOIN valid v ON v.request_id = c.request_id
  JOIN package_pricing pp ON pp.package_id = c.package_id JOIN services s ON s.pricing_id = pp.id
  WHERE s.status = 'active' AND s.date_renews IS NOT NULL
),
shifted AS (
  SELECT request_id, id FROM found WHERE mode = 'extend' AND (date_canceled IS NULL OR date_canceled > TIMESTAMP '2026-07-01')
  UNION
  SELECT f.request_id, f.id FROM found f JOIN {coerce_server_ids} n ON n.service_id = f.id
  WHERE f.mode = 'compensate' AND n.server_number BETWEEN f.server_min AND f.server_max
)
SELECT a.request_id AS first_request, b.request_id AS second_request, count(*) AS services, CAST(va.days + vb.days AS BIGINT) AS days
FROM shifted a JOIN shifted b ON a.id = b.id AND a.request_id < b.request_id
JOIN valid va ON va.request_id = a.request_id JOIN valid vb ON vb.request_id = b.request_id
GROUP BY ALL
