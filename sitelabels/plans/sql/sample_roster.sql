-- Every eligible gw volatiles sample with its SP-III-FT coordinates.
SELECT DISTINCT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date, x_coord, y_coord
FROM roster
