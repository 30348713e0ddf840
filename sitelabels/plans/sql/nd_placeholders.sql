-- Placeholder rows of normal samples with non-detects, under both settings for unvalidated results.
SELECT DISTINCT facility_id, task_code, sys_sample_code, sys_loc_code, sample_date, x_coord, y_coord, status,
       CASE WHEN validated_yn = 'Y' THEN 'No Detections' ELSE 'Data not yet available' END AS status_hidden,
       '--' AS converted_result_unit, true AS is_placeholder
FROM nd_src
