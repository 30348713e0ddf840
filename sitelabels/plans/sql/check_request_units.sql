-- Detections of each request that cannot be compared with a screening level.
rq AS (
  SELECT row_number() OVER () AS n, * FROM (SELECT * FROM report_requests UNION ALL SELECT * FROM standing_requests)
),
chosen AS (
  SELECT q.n, q.request_id, lower(rtrim(q.units)) AS units, upper(rtrim(q.screening_level)) AS level_set, j.cas_rn, j.result_unit
  FROM rq q JOIN jsr j ON q.facility_id = j.facility_id
  WHERE j.sample_type_code IN ('N', 'FD') AND starts_with(j.reportable_result, 'Y') AND j.result_type_code = 'TRG'
    AND j.detect_flag = 'Y' AND j.task_code IS NOT NULL
    AND CASE WHEN q.task_codes IS NULL THEN lower(trim(q.report_kind)) = 'fraction'
             ELSE list_contains(list_transform(string_split(q.task_codes, '|'), lambda x: upper(trim(x))), j.task_code) END
    AND (q.params IS NULL OR EXISTS (
          SELECT 1 FROM a WHERE a.cas_rn = j.cas_rn
            AND list_contains(list_transform(string_split(q.params, '|'), lambda x: upper(trim(x))), upper(a.chemical_name))))
    AND EXISTS (SELECT 1 FROM m WHERE m.grp_code = upper(rtrim(q.mth_grp)) AND m.analytic_method = j.analytic_method
                AND m.cas_rn = j.cas_rn AND m.fraction = replace(j.fraction, 'N', 'T'))
),
judged AS (
  SELECT c.request_id, c.cas_rn, c.result_unit, l.unit AS level_unit,
         CASE WHEN NOT EXISTS (SELECT 1 FROM uf WHERE uf.from_unit = c.result_unit AND uf.to_unit = c.units) THEN 'result unit'
              WHEN l.action_level IS NULL THEN 'no level'
              WHEN NOT EXISTS (SELECT 1 FROM uf WHERE uf.from_unit = l.unit AND uf.to_unit = c.units) THEN 'level unit' END AS reason
  FROM chosen c LEFT JOIN lv l ON l.action_level_code = c.level_set AND l.param_code = c.cas_rn
)
SELECT request_id, cas_rn, result_unit, level_unit, reason, count(*) AS detections
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
