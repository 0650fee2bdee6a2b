-- Days counted one by one, then joined to stretches of the same count.
WITH bills AS (SELECT DISTINCT * FROM renewal_cycles WHERE period_end > period_start),
days AS (
  SELECT service_id, CAST(unnest(generate_series(min(period_start), max(period_end) - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM bills GROUP BY service_id
),
counted AS (
  SELECT d.service_id, d.day, count(b.service_id) AS cycles
  FROM days d LEFT JOIN bills b ON b.service_id = d.service_id AND d.day >= b.period_start AND d.day < b.period_end
  GROUP BY d.service_id, d.day
),
stretches AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY service_id, cycles ORDER BY day) AS INTEGER) AS stretch FROM counted
)
SELECT service_id, min(day) AS from_date, max(day) + 1 AS to_date, cycles
FROM stretches WHERE cycles <> 1 GROUP BY service_id, cycles, stretch
