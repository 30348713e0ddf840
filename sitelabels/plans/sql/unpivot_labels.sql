-- One row per filled slot of the pivoted labels.
c AS (
  SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date_text AS sample_date,
         x_coord, y_coord, converted_result_unit AS units, slot, chemical_name AS chem,
         CASE WHEN exceed_flag = '1' THEN '<bol>' || result_label || '</bol>' ELSE result_label END AS result_label,
         value_plain AS result_value,
         coalesce(CASE WHEN strpos(CAST(action_level AS VARCHAR), '.') > 0
                       THEN regexp_replace(CAST(action_level AS VARCHAR), '\.?0+$', '')
                       ELSE CAST(action_level AS VARCHAR) END, 'NL') AS screening_level,
         '1' AS detect_flag, exceed_flag,
         count(*) OVER (PARTITION BY facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code,
                        sample_date_text, x_coord, y_coord, converted_result_unit) AS n
  FROM long_vol
),
f AS (
  SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date, units, slot,
         CASE WHEN n > 1 THEN coalesce(chem, '') ELSE chem END AS chem,
         CASE WHEN n > 1 THEN coalesce(result_label, '') ELSE result_label END AS result_label,
         CASE WHEN n > 1 THEN coalesce(result_value, '') ELSE result_value END AS result_value,
         CASE WHEN n > 1 THEN coalesce(screening_level, '') ELSE screening_level END AS screening_level,
         detect_flag, exceed_flag
  FROM c
)
SELECT * FROM f WHERE chem IS NOT NULL AND chem <> ''
