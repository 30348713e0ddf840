-- Non-detect rows of all-non-detect candidates collapsed to placeholder rows.
SELECT facility_id, task_code, sys_sample_code, sys_loc_code, status, count(*) AS nd_results
FROM nd_src GROUP BY facility_id, task_code, sys_sample_code, sys_loc_code, status
