-- Each staged reading with the device version valid at its device time.
SELECT s.event_id, s.device_id, s.event_ts, s.net_weight_kg, h.scd_id, h.site_id AS recorded_site_id,
       h.device_status AS recorded_status, h.calibration_state AS recorded_calibration,
       h.max_capacity_kg AS recorded_capacity_kg
FROM staged s
LEFT JOIN {scd2_history_replay} h
  ON s.device_id = h.device_id AND h.valid_from <= s.event_ts AND (h.valid_to IS NULL OR s.event_ts < h.valid_to)
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY h.valid_from DESC NULLS LAST, h.scd_id DESC NULLS LAST) = 1
