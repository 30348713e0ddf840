-- Each long row with its location's longest name.
w AS (
  SELECT facility_id, sys_loc_code, CAST(max(length(rtrim(chemical_name))) AS INTEGER) AS loc_width
  FROM long_vol WHERE sys_loc_code IS NOT NULL GROUP BY facility_id, sys_loc_code
)
SELECT l.facility_id, l.sys_sample_code, l.sys_loc_code, l.slot, l.chemical_name, w.loc_width
FROM long_vol l LEFT JOIN w ON l.facility_id = w.facility_id AND l.sys_loc_code = w.sys_loc_code
