-- Normal samples and field duplicates; only normal samples take placeholders.
SELECT sample_id, sample_type_code, sample_type_code = 'N' AS placeholder_eligible
FROM s WHERE sample_type_code IN ('N', 'FD')
