-- The earliest accepted delivery of every reading id.
SELECT event_id, device_id, site_id, material_code, gross_weight, tare_weight, net_weight, unit_of_measure,
       device_status, operator_id, shift, event_ts, kafka_partition, kafka_offset, timezone('UTC', ingest_ts) AS ingest_ts
FROM firsts
