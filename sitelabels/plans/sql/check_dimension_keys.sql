-- Repeated keys in the lookup tables, with row and distinct-row counts.
mk AS (
  SELECT 'method_group_members' AS table_name,
         concat_ws('|', coalesce(grp_code, ''), coalesce(analytic_method, ''), coalesce(fraction, ''), coalesce(cas_rn, '')) AS key_text,
         count(*) AS n
  FROM m GROUP BY grp_code, analytic_method, fraction, cas_rn, parameter
  UNION ALL
  SELECT 'dt_action_level_parameter',
         concat_ws('|', coalesce(action_level_code, ''), coalesce(param_code, '')), count(*)
  FROM lv GROUP BY action_level_code, param_code, action_level, unit
  UNION ALL
  SELECT 'dt_coordinate',
         concat_ws('|', coalesce(CAST(facility_id AS VARCHAR), ''), coalesce(sys_loc_code, ''), coalesce(coord_type_code, '')),
         count(*)
  FROM co GROUP BY facility_id, sys_loc_code, coord_type_code, x_coord, y_coord
  UNION ALL
  SELECT 'rt_analyte', coalesce(cas, ''), count(*)
  FROM (SELECT upper(rtrim(cas_rn)) AS cas, chemical_name, analyte_type FROM rt_analyte)
  GROUP BY cas, chemical_name, analyte_type
  UNION ALL
  SELECT 'unit_factors', concat_ws('|', coalesce(upper(f), ''), coalesce(upper(t), '')), count(*)
  FROM (SELECT lower(rtrim(from_unit)) AS f, lower(rtrim(to_unit)) AS t, factor FROM unit_factors)
  GROUP BY f, t, factor
)
SELECT table_name, key_text, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM mk GROUP BY table_name, key_text HAVING sum(n) > 1
