-- Normalised base tables (codes upper case without trailing blanks, units
-- lower case) and the default results view, screening levels and group.
r AS (
  SELECT test_id, facility_id, upper(rtrim(cas_rn)) AS cas_rn, result_value, lower(rtrim(result_unit)) AS result_unit,
         upper(rtrim(detect_flag)) AS detect_flag, upper(rtrim(reportable_result)) AS reportable_result,
         upper(rtrim(result_type_code)) AS result_type_code, upper(rtrim(validated_yn)) AS validated_yn,
         upper(rtrim(reporting_qualifier)) AS reporting_qualifier,
         upper(rtrim(interpreted_qualifiers)) AS interpreted_qualifiers
  FROM dt_result
),
te AS (
  SELECT test_id, facility_id, sample_id, upper(rtrim(analytic_method)) AS analytic_method,
         upper(rtrim(fraction)) AS fraction
  FROM dt_test
),
s AS (
  SELECT sample_id, facility_id, upper(rtrim(sys_sample_code)) AS sys_sample_code,
         upper(rtrim(sys_loc_code)) AS sys_loc_code, upper(rtrim(task_code)) AS task_code,
         upper(rtrim(sample_type_code)) AS sample_type_code, upper(rtrim(matrix_code)) AS matrix_code,
         CAST(sample_date AS TIMESTAMP) AS sample_date, start_depth, end_depth
  FROM dt_sample
),
a AS (SELECT upper(rtrim(cas_rn)) AS cas_rn, chemical_name FROM rt_analyte),
m AS (
  SELECT grp_name, upper(rtrim(grp_name)) AS grp_code, upper(rtrim(analytic_method)) AS analytic_method,
         upper(rtrim(fraction)) AS fraction, upper(rtrim(cas_rn)) AS cas_rn, parameter
  FROM method_group_members
),
lv AS (
  SELECT upper(rtrim(action_level_code)) AS action_level_code, upper(rtrim(param_code)) AS param_code,
         action_level, lower(rtrim(unit)) AS unit
  FROM dt_action_level_parameter
),
uf AS (SELECT DISTINCT lower(rtrim(from_unit)) AS from_unit, lower(rtrim(to_unit)) AS to_unit, factor FROM unit_factors),
loc AS (
  SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, loc_name,
         upper(rtrim(subfacility_code)) AS subfacility_code
  FROM dt_location
),
co AS (
  SELECT facility_id, upper(rtrim(sys_loc_code)) AS sys_loc_code, upper(rtrim(coord_type_code)) AS coord_type_code,
         x_coord, y_coord
  FROM dt_coordinate
),
sub AS (SELECT DISTINCT facility_id, upper(rtrim(subfacility_code)) AS subfacility_code, subfacility_name FROM dt_subfacility),
jsr AS (
  SELECT r.facility_id, s.sample_id, r.test_id, s.sys_sample_code, s.sys_loc_code, s.task_code, s.sample_type_code,
         s.matrix_code, s.sample_date, s.start_depth, s.end_depth, te.analytic_method, te.fraction, r.cas_rn,
         a.chemical_name, r.result_value, r.result_unit, r.detect_flag, r.reportable_result, r.result_type_code,
         r.validated_yn, r.reporting_qualifier, r.interpreted_qualifiers
  FROM r
  JOIN te ON r.facility_id = te.facility_id AND r.test_id = te.test_id
  JOIN s ON te.facility_id = s.facility_id AND te.sample_id = s.sample_id
  JOIN a ON r.cas_rn = a.cas_rn
),
view AS (
  SELECT j.facility_id, j.sample_id, j.test_id, l.subfacility_code, j.task_code, j.sys_sample_code, j.sys_loc_code,
         l.loc_name, j.sample_type_code, j.sample_date, j.start_depth, j.end_depth, c.x_coord, c.y_coord,
         j.analytic_method, j.fraction, j.cas_rn, j.chemical_name,
         CAST(CASE WHEN f.factor IS NOT NULL THEN CAST(j.result_value AS DECIMAL(24,6)) * f.factor
                   ELSE j.result_value END AS DECIMAL(38,12)) AS converted_result,
         CASE WHEN f.factor IS NOT NULL THEN 'ug/l' ELSE j.result_unit END AS converted_result_unit,
         j.detect_flag, j.reportable_result, j.result_type_code, j.validated_yn, j.reporting_qualifier,
         j.interpreted_qualifiers
  FROM jsr j
  LEFT JOIN loc l ON j.facility_id = l.facility_id AND j.sys_loc_code = l.sys_loc_code
  LEFT JOIN (SELECT * FROM co WHERE coord_type_code = 'SP-III-FT') c
         ON j.facility_id = c.facility_id AND j.sys_loc_code = c.sys_loc_code
  LEFT JOIN (SELECT from_unit, factor FROM uf WHERE to_unit = 'ug/l') f ON j.result_unit = f.from_unit
),
lv_gw AS (
  SELECT l.param_code,
         CAST(CASE WHEN f.factor IS NOT NULL THEN CAST(l.action_level AS DECIMAL(24,6)) * f.factor END
              AS DECIMAL(38,12)) AS action_level,
         CASE WHEN f.factor IS NOT NULL THEN 'ug/l' ELSE l.unit END AS action_level_unit
  FROM lv l LEFT JOIN (SELECT from_unit, factor FROM uf WHERE to_unit = 'ug/l') f ON l.unit = f.from_unit
  WHERE l.action_level_code = 'SL-GW-2015'
),
av AS (
  SELECT v.*, g.action_level, g.action_level_unit,
         CASE WHEN v.detect_flag = 'Y' THEN '1' ELSE '0' END AS detected,
         CASE WHEN v.detect_flag = 'Y' AND v.converted_result_unit = 'ug/l' AND v.converted_result IS NOT NULL
                   AND g.action_level IS NOT NULL AND v.converted_result >= g.action_level THEN '1' ELSE '0' END
           AS exceed_flag
  FROM view v LEFT JOIN lv_gw g ON v.cas_rn = g.param_code
),
mg_vol AS (SELECT DISTINCT grp_name, analytic_method, fraction, cas_rn, parameter FROM m WHERE grp_code = 'GW VOLATILES'),
txt AS (
  SELECT *, CASE WHEN strpos(CAST(converted_result AS VARCHAR), '.') > 0
                 THEN regexp_replace(CAST(converted_result AS VARCHAR), '\.?0+$', '')
                 ELSE CAST(converted_result AS VARCHAR) END AS value_plain
  FROM av
),
lab AS (
  SELECT *,
         CASE WHEN converted_result IS NULL THEN NULL ELSE concat_ws(' ',
           CASE WHEN detect_flag = 'N' THEN '<' END,
           nullif(regexp_extract(value_plain, '^-?') || format('{:,}', CAST(regexp_extract(value_plain, '^-?(\d+)', 1) AS HUGEINT))
                  || regexp_extract(value_plain, '^-?\d+(\.\d+)?$', 1), ''),
           coalesce(nullif(interpreted_qualifiers, ''),
                    nullif(replace(replace(reporting_qualifier, '+', ''), '-', ''), ''))) END AS result_label
  FROM txt
),
long_vol AS (
  SELECT l.*, strftime(l.sample_date, '%m/%d/%Y') AS sample_date_text,
         CAST(row_number() OVER (
           PARTITION BY l.facility_id, l.sys_sample_code, l.sys_loc_code, l.sample_type_code, l.task_code
           ORDER BY lower(l.chemical_name) NULLS FIRST, l.cas_rn NULLS FIRST, l.fraction NULLS FIRST,
                    l.converted_result NULLS FIRST, l.result_label NULLS FIRST, l.x_coord NULLS FIRST,
                    l.y_coord NULLS FIRST, l.converted_result_unit NULLS FIRST, l.action_level NULLS FIRST, l.action_level_unit NULLS FIRST,
                    l.test_id NULLS FIRST) AS INTEGER) AS slot
  FROM lab l
  WHERE l.sample_type_code IN ('N', 'FD') AND l.reportable_result = 'YES' AND l.result_type_code = 'TRG'
    AND l.detect_flag = 'Y' AND l.task_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = l.analytic_method AND g.cas_rn = l.cas_rn
                AND g.fraction = replace(l.fraction, 'N', 'T'))
)
,
nd_src AS (
  SELECT l.*, CASE WHEN l.detect_flag = 'N' AND l.validated_yn = 'Y' THEN 'No Detections' END AS status
  FROM view l
  WHERE l.sample_type_code = 'N' AND l.reportable_result = 'YES' AND l.result_type_code = 'TRG'
    AND l.detect_flag = 'N' AND l.task_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = l.analytic_method AND g.cas_rn = l.cas_rn
                AND g.fraction = replace(l.fraction, 'N', 'T'))
),
det AS (
  SELECT DISTINCT j.facility_id, j.sys_sample_code, j.sys_loc_code
  FROM jsr j
  WHERE j.sample_type_code IN ('N', 'FD') AND j.reportable_result = 'YES' AND j.result_type_code = 'TRG'
    AND j.detect_flag = 'Y' AND j.task_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = j.analytic_method AND g.cas_rn = j.cas_rn
                AND g.fraction = replace(j.fraction, 'N', 'T'))
),
swd AS (
  SELECT DISTINCT n.facility_id, n.task_code, n.sys_sample_code, n.sys_loc_code, n.sample_date, n.x_coord,
         n.y_coord, n.status, '--' AS converted_result_unit, true AS is_placeholder
  FROM nd_src n
  WHERE n.sys_sample_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM det d WHERE d.facility_id = n.facility_id AND d.sys_sample_code = n.sys_sample_code)
),
roster AS (
  SELECT DISTINCT j.facility_id, j.task_code, j.sys_sample_code, j.sys_loc_code, j.sample_type_code, j.sample_date,
         c.x_coord, c.y_coord
  FROM jsr j JOIN co c ON j.facility_id = c.facility_id AND j.sys_loc_code = c.sys_loc_code
  WHERE c.coord_type_code = 'SP-III-FT' AND j.sample_type_code IN ('N', 'FD')
    AND starts_with(j.reportable_result, 'Y') AND j.result_type_code = 'TRG' AND j.task_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = j.analytic_method AND g.cas_rn = j.cas_rn
                AND g.fraction = replace(j.fraction, 'N', 'T'))
),
detail_rows AS (
  SELECT x.*,
         CAST(row_number() OVER (
           PARTITION BY x.facility_id, x.sys_sample_code, x.sys_loc_code, x.sample_type_code, x.task_code,
                        x.sample_date, x.fraction
           ORDER BY lower(x.chemical_name) NULLS FIRST, x.cas_rn NULLS FIRST, x.converted_result NULLS FIRST,
                    x.x_coord NULLS FIRST, x.y_coord NULLS FIRST, x.converted_result_unit NULLS FIRST, x.result_label NULLS FIRST,
                    x.detect_flag NULLS FIRST, x.action_level NULLS FIRST, x.action_level_unit NULLS FIRST,
                    x.test_id NULLS FIRST) AS INTEGER) AS slot
  FROM (
    SELECT v.*
    FROM lab v
    WHERE EXISTS (SELECT 1 FROM co c WHERE v.facility_id = c.facility_id AND v.sys_loc_code = c.sys_loc_code
                  AND c.coord_type_code = 'SP-III-FT')
      AND v.sample_type_code IN ('N', 'FD') AND starts_with(v.reportable_result, 'Y')
      AND v.result_type_code = 'TRG' AND v.detect_flag = 'Y' AND v.task_code IS NOT NULL
      AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = v.analytic_method AND g.cas_rn = v.cas_rn
                  AND g.fraction = replace(v.fraction, 'N', 'T'))
  ) x
),
details AS (
  SELECT facility_id, task_code, sys_sample_code, sys_loc_code, sample_type_code, fraction, sample_date,
         x_coord, y_coord, slot, chemical_name, result_label, converted_result AS result_value, action_level,
         detected AS detect_flag, exceed_flag, converted_result_unit, false AS is_placeholder
  FROM detail_rows
  UNION ALL
  SELECT o.facility_id, o.task_code, o.sys_sample_code, o.sys_loc_code, o.sample_type_code, CAST(NULL AS VARCHAR),
         o.sample_date, o.x_coord, o.y_coord, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'No Detections',
         CAST(NULL AS DECIMAL(38,12)), CAST(NULL AS DECIMAL(38,12)), '0', '', CAST(NULL AS VARCHAR), true
  FROM roster o
  WHERE NOT EXISTS (SELECT 1 FROM detail_rows d WHERE d.facility_id = o.facility_id
                    AND d.sys_sample_code = o.sys_sample_code)
)
