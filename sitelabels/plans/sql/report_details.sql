-- The detects-and-non-detects long table before padding (detections only).
SELECT * FROM details
