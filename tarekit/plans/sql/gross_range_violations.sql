-- Silver readings with gross weight outside 1 to 15,000 kg.
SELECT event_id, device_id, site_id, gross_weight FROM silver WHERE gross_weight < 1 OR gross_weight > 15000
