-- Value and level as label text; NL for no level.
SELECT test_id, cas_rn, value_plain AS value_text,
       coalesce(CASE WHEN strpos(CAST(action_level AS VARCHAR), '.') > 0
                     THEN regexp_replace(CAST(action_level AS VARCHAR), '\.?0+$', '')
                     ELSE CAST(action_level AS VARCHAR) END, 'NL') AS level_text
FROM txt
