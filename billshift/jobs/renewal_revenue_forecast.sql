-- Every single renewal of a year, written out, with and without the extension.
WITH both_dates AS (
  SELECT true AS extended, id, pricing_id, status, date_renews, date_canceled FROM {extend_services} e
  UNION ALL SELECT false, id, pricing_id, status, date_renews, date_canceled FROM services
),
plans AS (
  SELECT b.*, pr.price, pr.currency,
         CASE WHEN pr.term >= 1 THEN CASE pr.period WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 WHEN 'year' THEN 365 END * pr.term END AS cycle
  FROM both_dates b JOIN package_pricing pp ON pp.id = b.pricing_id JOIN pricings pr ON pr.id = pp.pricing_id
  WHERE b.status = 'active' AND b.date_renews IS NOT NULL
),
renewals AS (
  SELECT extended, price, currency, date_canceled, date_renews + to_days(CAST(unnest(CASE WHEN cycle IS NULL THEN [0]
         ELSE range(0, greatest(1, datediff('day', date_renews, TIMESTAMP '2027-07-02')), CAST(cycle AS BIGINT)) END) AS INTEGER)) AS renews_at
  FROM plans
)
SELECT CAST(date_trunc('month', renews_at) AS DATE) AS month, currency,
       count(*) FILTER (NOT extended) AS renewals_before, CAST(coalesce(sum(price) FILTER (NOT extended), 0) AS DECIMAL(38,4)) AS revenue_before,
       count(*) FILTER (extended) AS renewals_after, CAST(coalesce(sum(price) FILTER (extended), 0) AS DECIMAL(38,4)) AS revenue_after
FROM renewals
WHERE renews_at >= TIMESTAMP '2026-07-01' AND renews_at < TIMESTAMP '2027-07-01' AND (date_canceled IS NULL OR renews_at < date_canceled)
GROUP BY ALL
