-- Per site: detections, exceedances, results without level, samples, placeholder samples and K.
d AS (
  SELECT facility_id, count(*) AS detections, count(CASE WHEN exceed_flag = '1' THEN 1 END) AS exceedances,
         count(CASE WHEN action_level IS NULL THEN 1 END) AS without_level,
         count(DISTINCT sys_sample_code) AS samples_with_detections
  FROM long_vol GROUP BY facility_id
),
p AS (SELECT facility_id, count(DISTINCT sys_sample_code) AS placeholder_samples FROM swd GROUP BY facility_id),
g AS (
  SELECT facility_id, count(chemical_name) AS n FROM long_vol
  GROUP BY facility_id, sys_sample_code, sys_loc_code, task_code, sample_type_code
),
k AS (SELECT facility_id, greatest(max(n), 1) AS k FROM g GROUP BY facility_id)
SELECT coalesce(d.facility_id, p.facility_id) AS facility_id,
       CAST(coalesce(d.detections, 0) AS BIGINT) AS detections, CAST(coalesce(d.exceedances, 0) AS BIGINT) AS exceedances,
       CAST(coalesce(d.without_level, 0) AS BIGINT) AS without_level,
       CAST(coalesce(d.samples_with_detections, 0) AS BIGINT) AS samples_with_detections,
       CAST(coalesce(p.placeholder_samples, 0) AS BIGINT) AS placeholder_samples,
       CAST(coalesce(k.k, 1) AS INTEGER) AS k
FROM d FULL JOIN p ON d.facility_id = p.facility_id
LEFT JOIN k ON coalesce(d.facility_id, p.facility_id) = k.facility_id
