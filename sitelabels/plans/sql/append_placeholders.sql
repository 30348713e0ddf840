-- Long rows followed by placeholder rows.
SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, slot, chemical_name, cas_rn,
       result_label, false AS is_placeholder
FROM long_vol
UNION ALL
SELECT facility_id, task_code, sys_sample_code, sys_loc_code, 'N', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       CAST(NULL AS VARCHAR), 'No Detections', true
FROM swd
