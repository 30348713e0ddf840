-- Not-applicable fraction read as total.
SELECT test_id, replace(fraction, 'N', 'T') AS folded FROM te
