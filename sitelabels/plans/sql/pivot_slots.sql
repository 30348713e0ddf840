-- One label row per sample with exactly K slot cells.
c AS (
  SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date_text AS sample_date,
         x_coord, y_coord, converted_result_unit AS units, slot, chemical_name AS chem,
         CASE WHEN exceed_flag = '1' THEN '<bol>' || result_label || '</bol>' ELSE result_label END AS result_label,
         value_plain AS result_value,
         coalesce(CASE WHEN strpos(CAST(action_level AS VARCHAR), '.') > 0
                       THEN regexp_replace(CAST(action_level AS VARCHAR), '\.?0+$', '')
                       ELSE CAST(action_level AS VARCHAR) END, 'NL') AS screening_level,
         '1' AS detect_flag, exceed_flag
  FROM long_vol
),
kk AS (SELECT CAST(greatest(max(slot), 1) AS INTEGER) AS k FROM long_vol),
g AS (
  SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date, x_coord, y_coord,
         units, count(*) AS n
  FROM c GROUP BY ALL
),
gi AS (SELECT g.*, i.i FROM g CROSS JOIN (SELECT unnest(range(1, (SELECT k FROM kk) + 1)) AS i) i),
j AS (
  SELECT gi.*, c.slot AS found, c.chem, c.result_label, c.result_value, c.screening_level, c.detect_flag,
         c.exceed_flag
  FROM gi LEFT JOIN c
    ON gi.facility_id IS NOT DISTINCT FROM c.facility_id AND gi.task_code IS NOT DISTINCT FROM c.task_code
   AND gi.sys_sample_code IS NOT DISTINCT FROM c.sys_sample_code AND gi.sys_loc_code IS NOT DISTINCT FROM c.sys_loc_code
   AND gi.sample_type_code IS NOT DISTINCT FROM c.sample_type_code AND gi.sample_date IS NOT DISTINCT FROM c.sample_date
   AND gi.x_coord IS NOT DISTINCT FROM c.x_coord AND gi.y_coord IS NOT DISTINCT FROM c.y_coord
   AND gi.units IS NOT DISTINCT FROM c.units AND c.slot = gi.i
)
SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date, x_coord, y_coord, units,
       list(CASE WHEN found IS NULL
                 THEN {'chem': '', 'result_label': '', 'result_value': '', 'screening_level': '',
                       'detect_flag': '', 'exceed_flag': ''}
                 WHEN n > 1
                 THEN {'chem': coalesce(chem, ''), 'result_label': coalesce(result_label, ''),
                       'result_value': coalesce(result_value, ''), 'screening_level': coalesce(screening_level, ''),
                       'detect_flag': coalesce(detect_flag, ''), 'exceed_flag': coalesce(exceed_flag, '')}
                 ELSE {'chem': chem, 'result_label': result_label, 'result_value': result_value,
                       'screening_level': screening_level, 'detect_flag': detect_flag, 'exceed_flag': exceed_flag}
            END ORDER BY i) AS slots
FROM j
GROUP BY facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, sample_date, x_coord, y_coord, units
