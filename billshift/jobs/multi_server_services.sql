-- Services with several server_id fields.
SELECT service_id, count(*) AS fields, count(DISTINCT value) AS distinct_values
FROM service_fields WHERE key = 'server_id' GROUP BY service_id HAVING count(*) >= 2
