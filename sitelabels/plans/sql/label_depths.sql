-- Depth interval text: start-end, or whichever end exists.
p AS (
  SELECT sample_id,
         CASE WHEN strpos(CAST(start_depth AS VARCHAR), '.') > 0
              THEN regexp_replace(CAST(start_depth AS VARCHAR), '\.?0+$', '') ELSE CAST(start_depth AS VARCHAR) END AS a,
         CASE WHEN strpos(CAST(end_depth AS VARCHAR), '.') > 0
              THEN regexp_replace(CAST(end_depth AS VARCHAR), '\.?0+$', '') ELSE CAST(end_depth AS VARCHAR) END AS b
  FROM s
)
SELECT sample_id, nullif(concat_ws('-', a, b), '') AS depth_label FROM p
