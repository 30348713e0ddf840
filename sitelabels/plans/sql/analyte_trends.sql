-- Every pair of quarters of an analyte at a location: rank test and median slope.
quarters AS (
  SELECT facility_id, sys_loc_code, cas_rn, year(sample_date) * 4 + quarter(sample_date) AS quarter,
         CAST(max(converted_result) FILTER (detect_flag = 'Y') AS DOUBLE) AS hit, CAST(max(converted_result) AS DOUBLE) AS upto
  FROM view v
  WHERE sample_type_code = 'N' AND reportable_result = 'YES' AND result_type_code = 'TRG' AND detect_flag IN ('Y', 'N')
    AND task_code IS NOT NULL AND sys_loc_code IS NOT NULL AND sample_date >= TIMESTAMP '1950-01-01'
    AND converted_result_unit = 'ug/l' AND converted_result IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = v.analytic_method AND g.cas_rn = v.cas_rn
                AND g.fraction = replace(v.fraction, 'N', 'T'))
  GROUP BY ALL
),
pairs AS (
  SELECT facility_id, sys_loc_code, cas_rn, sum(sign(coalesce(b.hit, -1e300) - coalesce(a.hit, -1e300))) AS score,
         list_sort(list((coalesce(b.hit, b.upto / 2) - coalesce(a.hit, a.upto / 2)) * 4 / (b.quarter - a.quarter))) AS slopes
  FROM quarters a JOIN quarters b USING (facility_id, sys_loc_code, cas_rn) WHERE a.quarter < b.quarter GROUP BY ALL
),
ties AS (
  SELECT facility_id, sys_loc_code, cas_rn, sum(n) AS quarters, sum(n) FILTER (hit IS NOT NULL) AS detections,
         sum(n * (n - 1) * (2 * n + 5)) AS tied
  FROM (SELECT facility_id, sys_loc_code, cas_rn, hit, count(*) AS n FROM quarters GROUP BY ALL) GROUP BY ALL
),
tested AS (
  SELECT *, (quarters * (quarters - 1) * (2 * quarters + 5) - tied) / 18 AS spread
  FROM ties JOIN pairs USING (facility_id, sys_loc_code, cas_rn) WHERE quarters >= 8
),
scored AS (
  SELECT *, CASE WHEN spread > 0 THEN (score - sign(score)) / sqrt(spread) ELSE 0 END AS z FROM tested
)
SELECT facility_id, sys_loc_code, cas_rn, quarters, coalesce(detections, 0) AS detections, score, z,
       (slopes[(len(slopes) + 1) // 2] + slopes[len(slopes) // 2 + 1]) / 2 AS slope_per_year,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'steady' END AS trend
FROM scored
