-- Samples with a qualifying gw volatiles detection.
SELECT DISTINCT j.facility_id, j.sys_sample_code, j.sys_loc_code
FROM jsr j
WHERE j.sample_type_code IN ('N', 'FD') AND j.reportable_result = 'YES' AND j.result_type_code = 'TRG'
  AND j.detect_flag = 'Y' AND j.task_code IS NOT NULL
  AND EXISTS (SELECT 1 FROM mg_vol g WHERE g.analytic_method = j.analytic_method AND g.cas_rn = j.cas_rn
              AND g.fraction = replace(j.fraction, 'N', 'T'))
