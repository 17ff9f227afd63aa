-- Rejected deliveries after mending code spelling and quoted weights, ranked
-- together with the accepted ones.
WITH mended AS (
    SELECT kafka_partition, kafka_offset, ingest_ts, event_id, device_id, is_obj, reject_reason,
           translate(trim(device_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS device_status,
           translate(trim(shift, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS shift,
           coalesce(gross_weight, CASE WHEN json_type(raw_payload, '$.gross_weight') = 'VARCHAR' AND regexp_full_match(json_extract_string(raw_payload, '$.gross_weight'), '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(raw_payload, '$.gross_weight') AS DOUBLE) END) AS gross_weight,
           coalesce(tare_weight, CASE WHEN json_type(raw_payload, '$.tare_weight') = 'VARCHAR' AND regexp_full_match(json_extract_string(raw_payload, '$.tare_weight'), '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(raw_payload, '$.tare_weight') AS DOUBLE) END) AS tare_weight
    FROM (SELECT * REPLACE (CASE WHEN is_obj THEN raw_payload END AS raw_payload) FROM routed WHERE reject_reason IS NOT NULL)
),
judged AS (
    SELECT *, CASE
        WHEN NOT is_obj THEN 'MALFORMED_JSON'
        WHEN event_id IS NULL OR device_id IS NULL THEN 'NULL_KEY_FIELD'
        WHEN (NOT isnan(gross_weight) AND gross_weight < 0) OR (NOT isnan(tare_weight) AND tare_weight < 0) THEN 'NEGATIVE_WEIGHT'
        WHEN NOT isnan(gross_weight) AND NOT isnan(tare_weight) AND gross_weight < tare_weight THEN 'GROSS_LT_TARE'
        WHEN device_status NOT IN ('OK', 'CALIB_WARN', 'FAULT') THEN 'UNKNOWN_STATUS'
        WHEN shift NOT IN ('DAY', 'EVENING', 'NIGHT') THEN 'UNKNOWN_SHIFT'
        WHEN gross_weight IS NULL OR tare_weight IS NULL OR isnan(gross_weight) OR isnan(tare_weight)
             OR device_status IS NULL OR shift IS NULL THEN 'OTHER' END AS remaining_reason
    FROM mended
),
usable AS (
    SELECT event_id, ingest_ts, kafka_partition, kafka_offset FROM accepted
    UNION ALL SELECT event_id, ingest_ts, kafka_partition, kafka_offset FROM judged WHERE remaining_reason IS NULL
),
first_usable AS (
    SELECT kafka_partition, kafka_offset FROM usable
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset) = 1
)
SELECT j.kafka_partition, j.kafka_offset, j.event_id, j.reject_reason, j.remaining_reason,
       CASE WHEN j.remaining_reason IS NOT NULL THEN 'REJECTED' WHEN f.kafka_offset IS NOT NULL THEN 'ADDED' ELSE 'REPEAT' END AS outcome
FROM judged j LEFT JOIN first_usable f ON j.kafka_partition = f.kafka_partition AND j.kafka_offset = f.kafka_offset
