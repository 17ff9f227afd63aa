-- The 288 newest five-minute rows across the four sites.
SELECT * FROM recent_rows
