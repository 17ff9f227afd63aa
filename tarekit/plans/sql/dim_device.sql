-- Current device dimension from each device's latest staged reading.
SELECT * FROM dim_device_rows
