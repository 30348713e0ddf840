-- Each surveyed location on its latest sampling day.
eligible AS (
  SELECT *, CAST(sample_date AS DATE) AS day,
         max(CAST(sample_date AS DATE)) OVER (PARTITION BY facility_id, sys_loc_code) AS latest_date
  FROM av
  WHERE sample_type_code IN ('N', 'FD') AND reportable_result = 'YES' AND result_type_code = 'TRG'
    AND detect_flag IN ('Y', 'N') AND task_code IS NOT NULL AND sys_loc_code IS NOT NULL
    AND x_coord IS NOT NULL AND y_coord IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = av.analytic_method AND g.cas_rn = av.cas_rn
                AND g.fraction = replace(av.fraction, 'N', 'T'))
),
points AS (
  SELECT facility_id, sys_loc_code, x_coord, y_coord, latest_date, count(DISTINCT sys_sample_code) AS samples,
         count(DISTINCT CASE WHEN detect_flag = 'Y' THEN cas_rn END) AS detected,
         count(DISTINCT CASE WHEN exceed_flag = '1' THEN cas_rn END) AS exceeding
  FROM eligible WHERE day = latest_date GROUP BY ALL
)
SELECT *, CASE WHEN exceeding > 0 THEN 'exceedance' WHEN detected > 0 THEN 'detection' ELSE 'no detections' END AS status
FROM points
