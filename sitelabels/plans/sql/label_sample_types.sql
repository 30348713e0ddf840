-- (dup) for field duplicates, primary otherwise.
SELECT sample_id, CASE WHEN sample_type_code = 'FD' THEN '(dup)' ELSE 'primary' END AS type_label FROM s
