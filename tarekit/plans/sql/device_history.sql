-- One scale's versions after the snapshot run, newest first.
WITH snapshot AS (
    WITH cur0 AS (
        SELECT device_id, site_id, device_status, max_capacity_kg, calibration_state, updated_at FROM dim_device_rows
    ),
    closed AS (SELECT * FROM device_versions WHERE valid_to IS NOT NULL),
    opened AS (SELECT * FROM device_versions WHERE valid_to IS NULL),
    last_end AS (SELECT device_id, max(valid_to) AS last_end FROM closed GROUP BY device_id),
    open_latest AS (SELECT device_id, max(updated_at) AS open_updated_at FROM opened GROUP BY device_id)
    SELECT scd_id, device_id, site_id, device_status, max_capacity_kg, calibration_state, updated_at, valid_from, valid_to
    FROM closed
    UNION ALL
    SELECT o.scd_id, o.device_id, o.site_id, o.device_status, o.max_capacity_kg, o.calibration_state, o.updated_at, o.valid_from,
           CASE WHEN c.device_id IS NULL THEN TIMESTAMP '2024-04-05 00:00:00'
                WHEN o.updated_at < c.updated_at THEN c.updated_at END
    FROM opened o LEFT JOIN cur0 c ON o.device_id = c.device_id
    UNION ALL
    SELECT md5(c.device_id || '|' || strftime(c.updated_at, '%Y-%m-%dT%H:%M:%S.%f')), c.device_id, c.site_id, c.device_status,
           c.max_capacity_kg, c.calibration_state, c.updated_at,
           CASE WHEN ol.open_updated_at IS NULL THEN greatest(c.updated_at, coalesce(le.last_end, c.updated_at))
                ELSE c.updated_at END,
           CAST(NULL AS TIMESTAMP)
    FROM cur0 c LEFT JOIN open_latest ol ON c.device_id = ol.device_id LEFT JOIN last_end le ON c.device_id = le.device_id
    WHERE ol.open_updated_at IS NULL OR ol.open_updated_at < c.updated_at
)
SELECT device_id, device_status, calibration_state, valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN 'CURRENT' ELSE 'HISTORICAL' END AS record_type
FROM snapshot WHERE device_id = 'SCL-SITE_A-01' ORDER BY valid_from DESC
