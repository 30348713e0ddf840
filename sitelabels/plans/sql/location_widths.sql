-- Longest name and label per location.
SELECT facility_id, sys_loc_code, CAST(max(length(rtrim(chemical_name))) AS INTEGER) AS name_width,
       CAST(max(length(rtrim(result_label))) AS INTEGER) AS label_width
FROM long_vol WHERE sys_loc_code IS NOT NULL GROUP BY facility_id, sys_loc_code
