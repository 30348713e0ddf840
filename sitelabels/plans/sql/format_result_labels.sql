-- Label template '< # Q' filled from each stored result.
p AS (
  SELECT test_id, cas_rn, result_value, detect_flag, interpreted_qualifiers, reporting_qualifier,
         CASE WHEN strpos(CAST(result_value AS VARCHAR), '.') > 0
              THEN regexp_replace(CAST(result_value AS VARCHAR), '\.?0+$', '')
              ELSE CAST(result_value AS VARCHAR) END AS plain
  FROM r
)
SELECT test_id, cas_rn,
       CASE WHEN result_value IS NULL THEN NULL ELSE concat_ws(' ',
         CASE WHEN detect_flag = 'N' THEN '<' END,
         nullif(regexp_extract(plain, '^-?') || format('{:,}', CAST(regexp_extract(plain, '^-?(\d+)', 1) AS HUGEINT))
                || regexp_extract(plain, '^-?\d+(\.\d+)?$', 1), ''),
         coalesce(nullif(interpreted_qualifiers, ''),
                  nullif(replace(replace(reporting_qualifier, '+', ''), '-', ''), ''))) END AS result_label
FROM p
