-- Staged readings: silver rows passing both weight flags.
SELECT * FROM staged
