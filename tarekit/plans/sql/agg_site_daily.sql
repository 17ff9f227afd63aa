-- Daily site rollup at the run clock 2024-04-05 00:00:00.
SELECT * FROM daily_rows
