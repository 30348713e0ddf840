-- Days on which an analyte starts or stops reaching its screening level at a location.
counted AS (
  SELECT facility_id, sys_loc_code, cas_rn, CAST(sample_date AS DATE) AS day, max(exceed_flag) AS state
  FROM av
  WHERE sample_type_code IN ('N', 'FD') AND reportable_result = 'YES' AND result_type_code = 'TRG'
    AND detect_flag IN ('Y', 'N') AND task_code IS NOT NULL AND sys_loc_code IS NOT NULL
    AND converted_result_unit = 'ug/l' AND converted_result IS NOT NULL AND action_level IS NOT NULL
    AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = av.analytic_method AND g.cas_rn = av.cas_rn
                AND g.fraction = replace(av.fraction, 'N', 'T'))
  GROUP BY ALL
),
seen AS (
  SELECT *, lag(day) OVER w AS previous_date, coalesce(lag(state) OVER w, '0') AS previous_state
  FROM counted WINDOW w AS (PARTITION BY facility_id, sys_loc_code, cas_rn ORDER BY day)
)
SELECT facility_id, sys_loc_code, cas_rn, day AS sample_date, previous_date,
       CASE state WHEN '1' THEN 'new' ELSE 'ended' END AS change
FROM seen WHERE state <> previous_state
