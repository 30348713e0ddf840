-- One row per request and distinct listed event, marking events the site has no samples for.
items AS (
  SELECT DISTINCT request_id, facility_id, upper(trim(item)) AS task_code
  FROM (SELECT request_id, facility_id, unnest(string_split(task_codes, '|')) AS item FROM report_requests)
  WHERE upper(trim(item)) <> ''
),
known AS (SELECT DISTINCT facility_id, task_code FROM s WHERE task_code IS NOT NULL)
SELECT i.request_id, i.task_code, k.task_code IS NOT NULL AS known
FROM items i LEFT JOIN known k ON i.facility_id = k.facility_id AND i.task_code = k.task_code
