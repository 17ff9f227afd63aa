-- The clean layer: first arrivals, typed device time, quality flags.
SELECT event_id, device_id, site_id, material_code, gross_weight, tare_weight, net_weight, unit_of_measure,
       device_status, operator_id, shift, timezone('UTC', event_ts) AS event_ts, kafka_partition, kafka_offset,
       timezone('UTC', ingest_ts) AS ingest_ts, dq_gross_ok, dq_net_matches, is_late, timezone('UTC', silver_ts) AS silver_ts
FROM silver
