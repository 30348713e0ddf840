-- Results with their converted screening level.
SELECT facility_id, sample_id, test_id, cas_rn, converted_result, converted_result_unit, detect_flag,
       action_level, action_level_unit
FROM av
