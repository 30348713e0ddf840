-- Header text: full and 30-character sample codes, location names cut to 30.
SELECT s.sample_id, s.sys_sample_code, substring(s.sys_sample_code, 1, 30) AS legacy_sample_code,
       substring(l.loc_name, 1, 30) AS loc_name
FROM s LEFT JOIN loc l ON s.facility_id = l.facility_id AND s.sys_loc_code = l.sys_loc_code
