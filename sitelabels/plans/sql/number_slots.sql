-- Detected target analytes numbered within their sample by name.
SELECT facility_id, sample_id, test_id, cas_rn, chemical_name,
       CAST(row_number() OVER (
         PARTITION BY facility_id, sys_sample_code, sys_loc_code, sample_type_code, task_code
         ORDER BY lower(chemical_name) NULLS FIRST, cas_rn NULLS FIRST, fraction NULLS FIRST,
                  result_value NULLS FIRST, test_id NULLS FIRST, sample_id NULLS FIRST) AS INTEGER) AS slot
FROM jsr WHERE detect_flag = 'Y' AND result_type_code = 'TRG'
