-- Whether each request may run and why not.
SELECT request_id,
       reason IS NULL AS valid, reason
FROM (
  SELECT DISTINCT request_id,
         CASE WHEN mode NOT IN ('extend', 'compensate') THEN 'bad_mode'
              WHEN days = 0 THEN 'zero_days'
              WHEN mode = 'compensate' AND (server_min IS NULL OR server_max IS NULL OR server_min < 0 OR server_max < 0
                                            OR server_min > server_max) THEN 'bad_range'
         END AS reason
  FROM adjust_requests
)
