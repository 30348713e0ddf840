-- Placeholder rows of samples without a qualifying detection.
SELECT * FROM swd
