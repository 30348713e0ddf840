-- Reporting qualifier without plus and minus signs.
SELECT test_id, cas_rn, reporting_qualifier, replace(replace(reporting_qualifier, '+', ''), '-', '') AS label_qualifier FROM r
