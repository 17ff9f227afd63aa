-- Staged readings from devices missing in the registry.
SELECT event_id, device_id, site_id FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM device_registry r WHERE r.device_id = s.device_id)
