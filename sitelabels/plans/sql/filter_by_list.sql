-- Samples whose event is in a pipe-delimited list.
SELECT sample_id, facility_id, task_code FROM s WHERE task_code IN ('ROW_GW_2016_3Q', 'GW_2016_3Q', 'SV_2017_COMP')
