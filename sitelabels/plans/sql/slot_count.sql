-- Per site, the most analytes of one label group in the long table; at least 1.
g AS (
  SELECT facility_id, count(chemical_name) AS n FROM long_vol
  GROUP BY facility_id, sys_sample_code, sys_loc_code, task_code, sample_type_code
)
SELECT facility_id, CAST(greatest(max(n), 1) AS INTEGER) AS k FROM g GROUP BY facility_id
