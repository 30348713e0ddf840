-- Samples with their location's SP-III-FT coordinates.
SELECT s.sample_id, s.facility_id, s.sys_loc_code, c.x_coord, c.y_coord
FROM s JOIN co c ON s.facility_id = c.facility_id AND s.sys_loc_code = c.sys_loc_code
WHERE c.coord_type_code = 'SP-III-FT'
