-- Each result converted to ug/l where a factor exists.
SELECT r.test_id, r.cas_rn,
       CAST(CASE WHEN f.factor IS NOT NULL THEN CAST(r.result_value AS DECIMAL(24,6)) * f.factor
                 ELSE r.result_value END AS DECIMAL(38,12)) AS converted_result,
       CASE WHEN f.factor IS NOT NULL THEN 'ug/l' ELSE r.result_unit END AS converted_result_unit,
       f.factor IS NOT NULL AS converted
FROM r LEFT JOIN (SELECT from_unit, factor FROM uf WHERE to_unit = 'ug/l') f ON r.result_unit = f.from_unit
