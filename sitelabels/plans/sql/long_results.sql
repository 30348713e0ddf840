-- The detects report's long table (gw volatiles, all events, ug/l, sl-gw-2015).
SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date_text AS sample_date,
       x_coord, y_coord, slot, chemical_name, cas_rn, fraction, result_label, converted_result,
       converted_result_unit, action_level, exceed_flag
FROM long_vol
