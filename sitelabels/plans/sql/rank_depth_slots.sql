-- Dense rank of lower-case names per location, sample type and start depth.
d AS (
  SELECT DISTINCT facility_id, sys_loc_code, sample_type_code, start_depth, lower(chemical_name) AS chemical_name
  FROM jsr WHERE result_type_code = 'TRG'
)
SELECT facility_id, sys_loc_code, sample_type_code, start_depth, chemical_name,
       CAST(dense_rank() OVER (PARTITION BY facility_id, sys_loc_code, sample_type_code, start_depth
                               ORDER BY chemical_name NULLS FIRST) AS INTEGER) AS slot
FROM d
