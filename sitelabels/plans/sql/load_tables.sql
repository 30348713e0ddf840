-- The results table with normalised codes.
SELECT * FROM r
