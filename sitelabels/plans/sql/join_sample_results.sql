-- One row per result with its test, sample and analyte.
SELECT * FROM jsr
