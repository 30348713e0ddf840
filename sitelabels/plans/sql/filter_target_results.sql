-- Target-analyte results only.
SELECT test_id, cas_rn, result_type_code, result_value FROM r WHERE result_type_code = 'TRG'
