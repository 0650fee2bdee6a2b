-- Run-ahead services per plan.
WITH pk AS (
  SELECT DISTINCT package_id FROM package_names
  WHERE lower(name) LIKE '%slc%' AND package_id <> 3
),
abn_all AS (
  SELECT s.id AS service_id, s.date_last_renewed, s.date_renews,
         CAST(datediff('day', CAST(s.date_last_renewed AS DATE), CAST(s.date_renews AS DATE)) AS INTEGER) AS diff,
         pr.period, pr.term, pr.id AS plan_id, pp.package_id,
         pl.limit_days
  FROM services s JOIN package_pricing pp ON pp.id = s.pricing_id JOIN pricings pr ON pr.id = pp.pricing_id JOIN plan_limits pl ON pl.id = pr.id
  WHERE pp.package_id IN (SELECT package_id FROM pk) AND s.status = 'active'
    AND s.date_last_renewed IS NOT NULL AND s.date_renews IS NOT NULL
),
abn AS (SELECT * FROM abn_all WHERE diff > limit_days)
SELECT plan_id AS pricing_id, period, term, count(*) AS services,
       CAST(max(diff - limit_days) AS INTEGER) AS max_excess, CAST(sum(diff - limit_days) AS BIGINT) AS total_excess
FROM abn GROUP BY plan_id, period, term
