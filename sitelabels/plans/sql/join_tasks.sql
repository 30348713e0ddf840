-- Facility 47's results with the ordinal of their event.
t AS (
  SELECT task_code, CAST(row_number() OVER (ORDER BY task_code) AS INTEGER) AS task_id
  FROM (SELECT DISTINCT task_code FROM s WHERE facility_id = 47 AND task_code IS NOT NULL)
)
SELECT v.sample_id, v.test_id, v.cas_rn, v.task_code, t.task_id
FROM view v JOIN t ON v.task_code = t.task_code WHERE v.facility_id = 47
