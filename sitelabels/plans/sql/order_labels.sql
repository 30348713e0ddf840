-- Output position of each label row: location, real date, fraction, type, sample.
d AS (SELECT DISTINCT facility_id, sys_loc_code, sample_date, fraction, sample_type_code, sys_sample_code FROM details)
SELECT *, CAST(row_number() OVER (ORDER BY facility_id NULLS FIRST, sys_loc_code NULLS FIRST, sample_date NULLS FIRST,
                                  fraction NULLS FIRST, sample_type_code NULLS FIRST, sys_sample_code NULLS FIRST)
               AS BIGINT) AS position
FROM d
