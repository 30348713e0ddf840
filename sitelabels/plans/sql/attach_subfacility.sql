-- Locations with their area name; names cut to 30 characters.
SELECT l.facility_id, l.sys_loc_code, l.subfacility_code, b.subfacility_name, substring(l.loc_name, 1, 30) AS loc_name
FROM loc l LEFT JOIN sub b ON l.facility_id = b.facility_id AND l.subfacility_code = b.subfacility_code
