-- Weighment fact: every staged reading with surrogate keys.
SELECT * FROM fact_rows
