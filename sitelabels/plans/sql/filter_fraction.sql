-- Total or dissolved, with not-applicable read as total.
SELECT test_id, replace(fraction, 'N', 'T') AS folded_fraction,
       coalesce(replace(fraction, 'N', 'T') = 'T', false) AS total,
       coalesce(replace(fraction, 'N', 'T') = 'D', false) AS dissolved
FROM te
