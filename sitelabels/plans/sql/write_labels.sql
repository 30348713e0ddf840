-- The stored sample exceedances, read back.
SELECT facility_id, sys_sample_code, sys_loc_code, task_code, sample_type_code, cas_rn, chemical_name,
       converted_result, converted_result_unit, action_level, exceed_flag
FROM long_vol
