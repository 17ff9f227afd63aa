-- Readings, tonnage and faults per site, day and reported shift.
SELECT site_id, CAST(event_ts AS DATE) AS event_date, shift, count(*) AS readings,
       CAST(sum(net_weight_kg) AS DECIMAL(38, 3)) AS net_kg,
       count(*) FILTER (WHERE device_status = 'FAULT') AS fault_readings
FROM staged GROUP BY 1, 2, 3
