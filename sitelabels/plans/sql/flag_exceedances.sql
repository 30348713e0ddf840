-- Detections at or above their level in ug/l.
SELECT facility_id, sample_id, test_id, cas_rn, converted_result, converted_result_unit, action_level,
       detected, exceed_flag
FROM av
