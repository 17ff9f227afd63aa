-- Every delivery once: broker metadata, twelve payload fields, raw text.
SELECT kafka_partition, kafka_offset, timezone('UTC', ingest_ts) AS ingest_ts, event_id, device_id, site_id,
       material_code, gross_weight, tare_weight, net_weight, unit_of_measure, device_status, operator_id, shift,
       event_ts, raw_payload
FROM decoded
