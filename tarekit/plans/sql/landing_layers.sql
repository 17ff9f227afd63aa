-- Landed deliveries taken through decode, routing, silver and staging, as
-- DuckDB common table expressions over the landed table scale_messages.
-- An independent statement of the layer rules, used to check the Spark jobs.
deliveries AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, ingest_ts, value
    FROM scale_messages
),
parsed AS (
    SELECT kafka_partition, kafka_offset, ingest_ts, value AS raw_payload,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS j0
    FROM deliveries
),
objects AS (
    SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM parsed
),
decoded AS (
    SELECT kafka_partition, kafka_offset, ingest_ts, raw_payload, j IS NOT NULL AS is_obj,
        CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
        CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN json_extract_string(j, '$.device_id') END AS device_id,
        CASE WHEN json_type(j, '$.site_id') = 'VARCHAR' THEN json_extract_string(j, '$.site_id') END AS site_id,
        CASE WHEN json_type(j, '$.material_code') = 'VARCHAR' THEN json_extract_string(j, '$.material_code') END AS material_code,
        CASE WHEN json_type(j, '$.gross_weight') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.gross_weight') AS DOUBLE) END AS gross_weight,
        CASE WHEN json_type(j, '$.tare_weight') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.tare_weight') AS DOUBLE) END AS tare_weight,
        CASE WHEN json_type(j, '$.net_weight') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.net_weight') AS DOUBLE) END AS net_weight,
        CASE WHEN json_type(j, '$.unit_of_measure') = 'VARCHAR' THEN json_extract_string(j, '$.unit_of_measure') END AS unit_of_measure,
        CASE WHEN json_type(j, '$.device_status') = 'VARCHAR' THEN json_extract_string(j, '$.device_status') END AS device_status,
        CASE WHEN json_type(j, '$.operator_id') = 'VARCHAR' THEN json_extract_string(j, '$.operator_id') END AS operator_id,
        CASE WHEN json_type(j, '$.shift') = 'VARCHAR' THEN json_extract_string(j, '$.shift') END AS shift,
        CASE WHEN json_type(j, '$.event_ts') = 'VARCHAR' THEN json_extract_string(j, '$.event_ts') END AS event_ts
    FROM objects
),
routed AS (
    SELECT *,
        CASE
            WHEN NOT is_obj THEN 'MALFORMED_JSON'
            WHEN event_id IS NULL OR device_id IS NULL THEN 'NULL_KEY_FIELD'
            WHEN (NOT isnan(gross_weight) AND gross_weight < 0) OR (NOT isnan(tare_weight) AND tare_weight < 0) THEN 'NEGATIVE_WEIGHT'
            WHEN NOT isnan(gross_weight) AND NOT isnan(tare_weight) AND gross_weight < tare_weight THEN 'GROSS_LT_TARE'
            WHEN device_status IS NOT NULL AND device_status NOT IN ('OK', 'CALIB_WARN', 'FAULT') THEN 'UNKNOWN_STATUS'
            WHEN shift IS NOT NULL AND shift NOT IN ('DAY', 'EVENING', 'NIGHT') THEN 'UNKNOWN_SHIFT'
            WHEN gross_weight IS NULL OR tare_weight IS NULL OR isnan(gross_weight) OR isnan(tare_weight)
                 OR device_status IS NULL OR shift IS NULL THEN 'OTHER'
        END AS reject_reason
    FROM decoded
),
accepted AS (
    SELECT * FROM routed WHERE reject_reason IS NULL
),
firsts AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset) = 1
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
        THEN try_strptime(
            substr(event_ts, 1, 10) || ' ' || substr(event_ts, 12, 8)
            || CASE WHEN regexp_extract(event_ts, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00'
                    ELSE regexp_extract(event_ts, '([+-]\d{2}:\d{2})$', 1) END,
            '%Y-%m-%d %H:%M:%S%z')
        END AS event_instant
    FROM firsts
),
silver AS (
    SELECT event_id, device_id, site_id, material_code, gross_weight, tare_weight, net_weight, unit_of_measure,
           device_status, operator_id, shift, event_instant AS event_ts, kafka_partition, kafka_offset, ingest_ts,
           gross_weight BETWEEN 1 AND 15000 AS dq_gross_ok,
           abs(net_weight - (gross_weight - tare_weight)) < 0.01 AS dq_net_matches,
           ingest_ts > event_instant + INTERVAL 5 MINUTE AS is_late,
           ingest_ts + INTERVAL 1 SECOND AS silver_ts
    FROM timed
),
staged AS (
    SELECT event_id, device_id, site_id, material_code, unit_of_measure, device_status, operator_id, shift,
           CAST(gross_weight AS DECIMAL(12, 3)) AS gross_weight_kg,
           CAST(tare_weight AS DECIMAL(12, 3)) AS tare_weight_kg,
           CAST(net_weight AS DECIMAL(12, 3)) AS net_weight_kg,
           timezone('UTC', event_ts) AS event_ts, timezone('UTC', ingest_ts) AS ingest_ts,
           dq_gross_ok, dq_net_matches, is_late, timezone('UTC', silver_ts) AS silver_ts
    FROM silver
    WHERE dq_gross_ok AND dq_net_matches
),
site_keys AS (
    SELECT site_id, CAST(row_number() OVER (ORDER BY site_id NULLS LAST) AS BIGINT) AS site_sk
    FROM (SELECT DISTINCT site_id FROM staged)
),
material_keys AS (
    SELECT material_code, CAST(row_number() OVER (ORDER BY material_code NULLS LAST) AS BIGINT) AS material_sk
    FROM (SELECT DISTINCT material_code FROM staged)
),
dim_site_rows AS (
    SELECT site_sk, site_id,
           CASE site_id WHEN 'SITE_A' THEN 'Charlotte Plant' WHEN 'SITE_B' THEN 'Atlanta Facility'
                        WHEN 'SITE_C' THEN 'Houston Depot' WHEN 'SITE_D' THEN 'Nashville Hub' ELSE site_id END AS site_name,
           CASE site_id WHEN 'SITE_A' THEN 'Southeast' WHEN 'SITE_B' THEN 'Southeast'
                        WHEN 'SITE_C' THEN 'South' WHEN 'SITE_D' THEN 'Southeast' ELSE 'Unknown' END AS region,
           TIMESTAMP '2024-04-05 00:00:00' AS loaded_at
    FROM site_keys
),
dim_material_rows AS (
    SELECT material_sk, material_code,
           CASE material_code WHEN 'STEEL_COIL' THEN 'Ferrous Metal' WHEN 'ALUMINUM_BILLET' THEN 'Non-Ferrous Metal'
                              WHEN 'COPPER_WIRE' THEN 'Non-Ferrous Metal' WHEN 'PLASTIC_PELLET' THEN 'Polymer'
                              WHEN 'RUBBER_BLOCK' THEN 'Elastomer' ELSE 'Unknown' END AS material_category,
           TIMESTAMP '2024-04-05 00:00:00' AS loaded_at
    FROM material_keys
),
dim_device_rows AS (
    SELECT md5(device_id) AS device_sk, device_id, site_id, device_status,
           CAST(CASE try_cast(CASE WHEN regexp_full_match(trim(split_part(device_id, '-', 3)), '[+-]?[0-9]+')
                                   THEN trim(split_part(device_id, '-', 3)) END AS INTEGER)
                WHEN 1 THEN 5000 WHEN 2 THEN 10000 WHEN 3 THEN 2000 ELSE 0 END AS INTEGER) AS max_capacity_kg,
           CASE device_status WHEN 'OK' THEN 'CALIBRATED' WHEN 'CALIB_WARN' THEN 'DUE_SOON'
                              WHEN 'FAULT' THEN 'UNCALIBRATED' END AS calibration_state,
           silver_ts AS updated_at, true AS is_current
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY device_id
                               ORDER BY silver_ts DESC, event_ts DESC NULLS LAST, event_id DESC) = 1
),
fact_rows AS (
    SELECT s.event_id, d.device_sk, m.material_sk, k.site_sk, s.gross_weight_kg, s.tare_weight_kg, s.net_weight_kg,
           s.unit_of_measure, s.device_status, s.operator_id, s.shift, s.is_late, s.event_ts, s.ingest_ts,
           s.silver_ts, TIMESTAMP '2024-04-05 00:00:00' AS gold_loaded_at
    FROM staged s
    LEFT JOIN dim_device_rows d ON s.device_id = d.device_id
    LEFT JOIN material_keys m ON s.material_code = m.material_code
    LEFT JOIN site_keys k ON s.site_id = k.site_id
),
throughput_rows AS (
    SELECT site_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS reading_count,
           CAST(sum(net_weight_kg) AS DECIMAL(38, 3)) AS total_net_weight_kg,
           CAST((2 * CAST(sum(net_weight_kg) * 1000 AS HUGEINT) + count(*)) // (2 * count(*)) / 1000 AS DECIMAL(12, 3)) AS avg_net_weight_kg,
           count(*) FILTER (WHERE device_status = 'FAULT') AS fault_count,
           count(*) FILTER (WHERE is_late) AS late_count,
           TIMESTAMP '2024-04-05 00:00:00' AS refreshed_at
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start FROM staged)
    GROUP BY 1, 2
),
daily_rows AS (
    SELECT site_id, CAST(event_ts AS DATE) AS event_date, count(*) AS total_readings,
           CAST(sum(net_weight_kg) AS DECIMAL(38, 3)) AS total_net_weight_kg,
           CAST((2 * CAST(sum(net_weight_kg) * 1000 AS HUGEINT) + count(*)) // (2 * count(*)) / 1000 AS DECIMAL(12, 3)) AS avg_net_weight_kg,
           max(net_weight_kg) AS max_net_weight_kg,
           count(DISTINCT device_id) AS active_devices, count(DISTINCT material_code) AS distinct_materials,
           count(*) FILTER (WHERE device_status = 'FAULT') AS fault_readings,
           count(*) FILTER (WHERE is_late) AS late_readings,
           TIMESTAMP '2024-04-05 00:00:00' AS refreshed_at
    FROM staged GROUP BY 1, 2
),
recent_rows AS (
    SELECT window_start, site_id, reading_count FROM throughput_rows
    WHERE site_id IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D')
    ORDER BY window_start DESC NULLS LAST, site_id LIMIT 288
)
