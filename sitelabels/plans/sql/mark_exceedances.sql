-- Labels padded per location, then exceedances wrapped in bold tags.
w AS (
  SELECT facility_id, sys_loc_code, CAST(max(length(rtrim(result_label))) AS INTEGER) AS label_width
  FROM long_vol WHERE sys_loc_code IS NOT NULL GROUP BY facility_id, sys_loc_code
),
p AS (
  SELECT l.facility_id, l.sys_sample_code, l.sys_loc_code, l.slot, l.exceed_flag,
         CASE WHEN w.label_width IS NULL OR l.result_label IS NULL THEN l.result_label
              ELSE rpad(rtrim(l.result_label), CAST(greatest(w.label_width, length(rtrim(l.result_label))) AS INTEGER), ' ') END AS padded
  FROM long_vol l LEFT JOIN w ON l.facility_id = w.facility_id AND l.sys_loc_code = w.sys_loc_code
)
SELECT facility_id, sys_sample_code, sys_loc_code, slot,
       CASE WHEN exceed_flag = '1' THEN '<bol>' || padded || '</bol>' ELSE padded END AS marked_label
FROM p
