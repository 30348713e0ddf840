-- Roster samples without a detection row.
SELECT o.* FROM roster o
WHERE NOT EXISTS (SELECT 1 FROM detail_rows d WHERE d.facility_id = o.facility_id AND d.sys_sample_code = o.sys_sample_code)
