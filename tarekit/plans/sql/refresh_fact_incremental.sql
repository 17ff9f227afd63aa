-- Fact built at 2024-03-18 and refreshed at 2024-04-05 with stable keys:
-- rows loaded by the first run carry its stamp, the rest the second run's.
WITH first_sites AS (SELECT DISTINCT site_id AS code FROM staged WHERE silver_ts <= TIMESTAMP '2024-03-18 00:00:00'),
first_materials AS (SELECT DISTINCT material_code AS code FROM staged WHERE silver_ts <= TIMESTAMP '2024-03-18 00:00:00'),
site_old AS (SELECT code, row_number() OVER (ORDER BY code NULLS LAST) AS sk FROM first_sites),
site_new AS (
    SELECT code, (SELECT coalesce(max(sk), 0) FROM site_old) + row_number() OVER (ORDER BY code NULLS LAST) AS sk
    FROM (SELECT DISTINCT site_id AS code FROM staged) a
    WHERE NOT EXISTS (SELECT 1 FROM first_sites f WHERE f.code IS NOT DISTINCT FROM a.code)
),
material_old AS (SELECT code, row_number() OVER (ORDER BY code NULLS LAST) AS sk FROM first_materials),
material_new AS (
    SELECT code, (SELECT coalesce(max(sk), 0) FROM material_old) + row_number() OVER (ORDER BY code NULLS LAST) AS sk
    FROM (SELECT DISTINCT material_code AS code FROM staged) a
    WHERE NOT EXISTS (SELECT 1 FROM first_materials f WHERE f.code IS NOT DISTINCT FROM a.code)
),
site_sks AS (SELECT * FROM site_old UNION ALL SELECT * FROM site_new),
material_sks AS (SELECT * FROM material_old UNION ALL SELECT * FROM material_new)
SELECT s.event_id, md5(s.device_id) AS device_sk, CAST(m.sk AS BIGINT) AS material_sk, CAST(k.sk AS BIGINT) AS site_sk,
       s.gross_weight_kg, s.tare_weight_kg, s.net_weight_kg, s.unit_of_measure, s.device_status, s.operator_id, s.shift,
       s.is_late, s.event_ts, s.ingest_ts, s.silver_ts,
       CASE WHEN s.silver_ts <= TIMESTAMP '2024-03-18 00:00:00' THEN TIMESTAMP '2024-03-18 00:00:00'
            ELSE TIMESTAMP '2024-04-05 00:00:00' END AS gold_loaded_at
FROM staged s
LEFT JOIN material_sks m ON s.material_code = m.code
LEFT JOIN site_sks k ON s.site_id = k.code
