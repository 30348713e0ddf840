-- Text detect flag of each result.
SELECT test_id, cas_rn, detect_flag, CASE WHEN detect_flag = 'Y' THEN '1' ELSE '0' END AS detected FROM r
