-- Detect-mode membership of each result.
SELECT test_id, cas_rn, detect_flag,
       coalesce(detect_flag = 'Y', false) AS in_detects,
       coalesce(detect_flag = 'N', false) AS in_nds,
       coalesce(detect_flag IN ('Y', 'N'), false) AS in_both
FROM r
