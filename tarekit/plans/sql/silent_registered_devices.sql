-- Registered scales that delivered no staged reading.
SELECT device_id, site_id, scale_type, retired_on FROM device_registry r
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.device_id = r.device_id)
