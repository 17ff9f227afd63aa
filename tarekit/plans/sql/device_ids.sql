-- Sorted device ids of the current device dimension.
SELECT DISTINCT device_id FROM staged ORDER BY device_id
