-- Services whose date the extension changed, with their dates before it, after it and after a compensation that followed.
WITH dates AS (
  SELECT run.id AS service_id, given.date_renews AS original_date, run.date_renews AS run_date,
         CASE WHEN run.id IN (SELECT service_id FROM {server_range_services} s)
              THEN run.date_renews + INTERVAL 7 DAY ELSE run.date_renews END AS "current_date"
  FROM {extension_run} run JOIN services given ON given.id = run.id
  WHERE run.date_renews IS DISTINCT FROM given.date_renews
)
SELECT service_id, original_date, run_date, "current_date", "current_date" IS NOT DISTINCT FROM run_date AS restored,
       CASE WHEN "current_date" IS NOT DISTINCT FROM run_date THEN original_date ELSE "current_date" END AS date_renews
FROM dates
