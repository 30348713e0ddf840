-- Per site, the most depth-labelled rows of one location, event, type and date.
va AS (
  SELECT j.*, l.loc_name, c.x_coord, c.y_coord,
         CAST(CASE WHEN f.factor IS NOT NULL THEN CAST(j.result_value AS DECIMAL(24,6)) * f.factor
                   ELSE j.result_value END AS DECIMAL(38,12)) AS converted_result,
         CASE WHEN f.factor IS NOT NULL THEN 'ug/m3' ELSE j.result_unit END AS converted_result_unit
  FROM jsr j
  LEFT JOIN loc l ON j.facility_id = l.facility_id AND j.sys_loc_code = l.sys_loc_code
  LEFT JOIN (SELECT * FROM co WHERE coord_type_code = 'SP-III-FT') c
         ON j.facility_id = c.facility_id AND j.sys_loc_code = c.sys_loc_code
  LEFT JOIN (SELECT from_unit, factor FROM uf WHERE to_unit = 'ug/m3') f ON j.result_unit = f.from_unit
  WHERE j.sample_type_code IN ('N', 'FD') AND starts_with(j.reportable_result, 'Y') AND j.result_type_code = 'TRG'
    AND j.task_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM m g WHERE g.grp_code = 'AIR BTEX AND NAPHTHALENE' AND g.analytic_method = j.analytic_method
                AND g.cas_rn = j.cas_rn AND g.fraction = replace(j.fraction, 'N', 'T'))
),
la AS (
  SELECT l.param_code,
         CAST(CASE WHEN f.factor IS NOT NULL THEN CAST(l.action_level AS DECIMAL(24,6)) * f.factor END
              AS DECIMAL(38,12)) AS action_level
  FROM lv l LEFT JOIN (SELECT from_unit, factor FROM uf WHERE to_unit = 'ug/m3') f ON l.unit = f.from_unit
  WHERE l.action_level_code = 'SL-AIR-RESIDENTIAL'
),
x AS (
  SELECT v.*, a2.action_level,
         CASE WHEN strpos(CAST(v.converted_result AS VARCHAR), '.') > 0
              THEN regexp_replace(CAST(v.converted_result AS VARCHAR), '\.?0+$', '')
              ELSE CAST(v.converted_result AS VARCHAR) END AS value_plain,
         nullif(concat_ws('-',
           CASE WHEN strpos(CAST(v.start_depth AS VARCHAR), '.') > 0
                THEN regexp_replace(CAST(v.start_depth AS VARCHAR), '\.?0+$', '') ELSE CAST(v.start_depth AS VARCHAR) END,
           CASE WHEN strpos(CAST(v.end_depth AS VARCHAR), '.') > 0
                THEN regexp_replace(CAST(v.end_depth AS VARCHAR), '\.?0+$', '') ELSE CAST(v.end_depth AS VARCHAR) END),
           '') AS sample_depth
  FROM va v LEFT JOIN la a2 ON v.cas_rn = a2.param_code
),
dl AS (
SELECT facility_id, task_code, sys_loc_code, sample_type_code, sample_date, sample_depth, x_coord, y_coord,
       CAST(dense_rank() OVER (PARTITION BY facility_id, sys_loc_code, sample_type_code, start_depth
                               ORDER BY lower(chemical_name) NULLS FIRST) AS INTEGER) AS slot,
       chemical_name, cas_rn,
       CASE WHEN converted_result IS NULL THEN NULL ELSE concat_ws(' ',
         CASE WHEN detect_flag = 'N' THEN '<' END,
         nullif(format('{:,}', CAST(regexp_extract(value_plain, '^(-?\d+)', 1) AS HUGEINT))
                || regexp_extract(value_plain, '^-?\d+(\.\d+)?$', 1), ''),
         coalesce(nullif(interpreted_qualifiers, ''),
                  nullif(replace(replace(reporting_qualifier, '+', ''), '-', ''), ''))) END AS result_label,
       converted_result, converted_result_unit, action_level,
       CASE WHEN detect_flag = 'Y' THEN '1' ELSE '0' END AS detected,
       CASE WHEN detect_flag = 'Y' AND converted_result_unit = 'ug/m3' AND converted_result IS NOT NULL
                 AND action_level IS NOT NULL AND converted_result >= action_level THEN '1' ELSE '0' END AS exceed_flag
FROM x
),
g AS (
  SELECT facility_id, count(sample_depth) AS n FROM dl
  GROUP BY facility_id, sys_loc_code, task_code, sample_type_code, sample_date
)
SELECT facility_id, CAST(max(n) AS BIGINT) AS depth_count FROM g GROUP BY facility_id
