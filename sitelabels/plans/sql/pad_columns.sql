-- Names padded to the location's longest name plus three.
w AS (
  SELECT facility_id, sys_loc_code, CAST(max(length(rtrim(chemical_name))) AS INTEGER) AS loc_width
  FROM long_vol WHERE sys_loc_code IS NOT NULL GROUP BY facility_id, sys_loc_code
)
SELECT l.facility_id, l.sys_sample_code, l.sys_loc_code, l.slot,
       CASE WHEN w.loc_width IS NULL OR l.chemical_name IS NULL THEN l.chemical_name
            ELSE rpad(rtrim(l.chemical_name), CAST(greatest(w.loc_width + 3, length(rtrim(l.chemical_name))) AS INTEGER), ' ') END
         AS padded_name
FROM long_vol l LEFT JOIN w ON l.facility_id = w.facility_id AND l.sys_loc_code = w.sys_loc_code
