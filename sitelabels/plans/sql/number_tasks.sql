-- Facility 47's events numbered in code order.
t AS (SELECT DISTINCT task_code FROM s WHERE facility_id = 47 AND task_code IS NOT NULL)
SELECT task_code, CAST(row_number() OVER (ORDER BY task_code) AS INTEGER) AS task_id FROM t
