-- Dissolved gw alkylated PAHs detections with area names, aliases and slots by stored name.
g AS (SELECT DISTINCT grp_name, analytic_method, fraction, cas_rn, parameter FROM m WHERE grp_code = 'GW ALKYLATED PAHS'),
x AS (
  SELECT l.*, g.parameter, coalesce(g.parameter, l.chemical_name) AS display_name, b.subfacility_name,
         substring(l.loc_name, 1, 30) AS loc_name_cut
  FROM lab l
  JOIN g ON g.analytic_method = l.analytic_method AND g.cas_rn = l.cas_rn AND g.fraction = replace(l.fraction, 'N', 'T')
  LEFT JOIN sub b ON l.facility_id = b.facility_id AND l.subfacility_code = b.subfacility_code
  WHERE l.sample_type_code IN ('N', 'FD') AND l.reportable_result = 'YES' AND l.result_type_code = 'TRG'
    AND l.detect_flag = 'Y' AND l.task_code IS NOT NULL AND replace(l.fraction, 'N', 'T') = 'D'
)
SELECT facility_id, subfacility_name, task_code, sys_sample_code, sys_loc_code, loc_name_cut AS loc_name,
       sample_type_code, sample_date, x_coord, y_coord,
       CAST(row_number() OVER (
         PARTITION BY facility_id, sys_sample_code, sys_loc_code, sample_type_code, task_code, sample_date
         ORDER BY lower(chemical_name) NULLS FIRST, cas_rn NULLS FIRST, converted_result NULLS FIRST,
                  x_coord NULLS FIRST, y_coord NULLS FIRST, converted_result_unit NULLS FIRST, fraction NULLS FIRST, result_label NULLS FIRST,
                  display_name NULLS FIRST, action_level NULLS FIRST, action_level_unit NULLS FIRST,
                  test_id NULLS FIRST) AS INTEGER) AS slot,
       display_name, cas_rn, result_label, converted_result, action_level, exceed_flag
FROM x
