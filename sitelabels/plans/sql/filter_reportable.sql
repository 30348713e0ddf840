-- Strict (exactly YES) and loose (starts with Y) reportable rules.
SELECT test_id, cas_rn, reportable_result,
       coalesce(reportable_result = 'YES', false) AS exact_yes,
       coalesce(starts_with(reportable_result, 'Y'), false) AS starts_y
FROM r
