-- Facility 47's events among a requested list.
SELECT DISTINCT task_code FROM s
WHERE facility_id = 47 AND task_code IN ('ROW_GW_2016_3Q', 'GW_2016_3Q', 'GW_2030_1Q')
