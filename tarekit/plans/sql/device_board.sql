-- Current devices of the four sites, by site then id.
SELECT device_id, site_id, device_status, calibration_state, max_capacity_kg, updated_at
FROM dim_device_rows WHERE is_current AND site_id IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D')
ORDER BY site_id, device_id
