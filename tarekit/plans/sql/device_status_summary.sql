-- Last time each device was seen in each status at each site.
SELECT device_id, site_id, device_status,
       CAST(CASE try_cast(CASE WHEN regexp_full_match(trim(split_part(device_id, '-', 3)), '[+-]?[0-9]+')
                               THEN trim(split_part(device_id, '-', 3)) END AS INTEGER)
            WHEN 1 THEN 5000 WHEN 2 THEN 10000 WHEN 3 THEN 2000 ELSE 0 END AS INTEGER) AS max_capacity_kg,
       CASE device_status WHEN 'OK' THEN 'CALIBRATED' WHEN 'CALIB_WARN' THEN 'DUE_SOON'
                          WHEN 'FAULT' THEN 'UNCALIBRATED' END AS calibration_state,
       max(silver_ts) AS updated_at
FROM staged GROUP BY device_id, site_id, device_status
