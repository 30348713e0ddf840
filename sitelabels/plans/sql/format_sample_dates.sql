-- Sample dates as MM/dd/yyyy.
SELECT sample_id, strftime(sample_date, '%m/%d/%Y') AS date_text FROM s
