-- Result value as text with thousands separators.
p AS (
  SELECT test_id, cas_rn, result_value,
         CASE WHEN strpos(CAST(result_value AS VARCHAR), '.') > 0
              THEN regexp_replace(CAST(result_value AS VARCHAR), '\.?0+$', '')
              ELSE CAST(result_value AS VARCHAR) END AS plain
  FROM r
)
SELECT test_id, cas_rn, result_value,
       CASE WHEN plain IS NULL THEN NULL
            ELSE regexp_extract(plain, '^-?') || format('{:,}', CAST(regexp_extract(plain, '^-?(\d+)', 1) AS HUGEINT))
                 || regexp_extract(plain, '^-?\d+(\.\d+)?$', 1) END AS value_text
FROM p
