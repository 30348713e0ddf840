-- Field duplicates against the primary samples of the same location, day, fraction and analyte.
days AS (
  SELECT facility_id, sys_loc_code, CAST(sample_date AS DATE) AS sample_date, cas_rn, fraction,
         max(converted_result) FILTER (detect_flag = 'Y' AND sample_type_code = 'N') AS primary_result,
         max(converted_result) FILTER (detect_flag = 'Y' AND sample_type_code = 'FD') AS duplicate_result
  FROM view v
  WHERE reportable_result = 'YES' AND result_type_code = 'TRG' AND detect_flag IN ('Y', 'N') AND task_code IS NOT NULL
    AND sys_loc_code IS NOT NULL AND converted_result_unit = 'ug/l' AND converted_result IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = v.analytic_method AND g.cas_rn = v.cas_rn
                AND g.fraction = replace(v.fraction, 'N', 'T'))
  GROUP BY ALL
  HAVING bool_or(sample_type_code = 'N') AND bool_or(sample_type_code = 'FD')
),
compared AS (
  SELECT *, CASE WHEN primary_result = duplicate_result THEN 0
                 ELSE abs(CAST(primary_result AS DOUBLE) - CAST(duplicate_result AS DOUBLE)) * 200
                      / (abs(CAST(primary_result AS DOUBLE)) + abs(CAST(duplicate_result AS DOUBLE))) END AS difference_percent
  FROM days
)
SELECT *, CASE WHEN difference_percent <= 30 THEN 'close' WHEN difference_percent > 30 THEN 'apart'
               WHEN primary_result IS NULL AND duplicate_result IS NULL THEN 'none detected' ELSE 'one detected' END AS agreement
FROM compared
