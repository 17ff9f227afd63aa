-- Failure count of each of the 30 declared data tests over the gold tables.
SELECT 'stg_weigh_readings' AS table_name, 'event_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM staged
UNION ALL
SELECT 'stg_weigh_readings' AS table_name, 'device_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE device_id IS NULL) AS failures FROM staged
UNION ALL
SELECT 'stg_weigh_readings' AS table_name, 'site_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE site_id IS NULL) AS failures FROM staged
UNION ALL
SELECT 'stg_weigh_readings' AS table_name, 'gross_weight_kg' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE gross_weight_kg IS NULL) AS failures FROM staged
UNION ALL
SELECT 'stg_weigh_readings' AS table_name, 'net_weight_kg' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE net_weight_kg IS NULL) AS failures FROM staged
UNION ALL
SELECT 'fact_weighments' AS table_name, 'event_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM fact_rows
UNION ALL
SELECT 'fact_weighments' AS table_name, 'device_sk' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE device_sk IS NULL) AS failures FROM fact_rows
UNION ALL
SELECT 'fact_weighments' AS table_name, 'material_sk' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE material_sk IS NULL) AS failures FROM fact_rows
UNION ALL
SELECT 'fact_weighments' AS table_name, 'site_sk' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE site_sk IS NULL) AS failures FROM fact_rows
UNION ALL
SELECT 'fact_weighments' AS table_name, 'net_weight_kg' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE net_weight_kg IS NULL) AS failures FROM fact_rows
UNION ALL
SELECT 'dim_device' AS table_name, 'device_sk' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE device_sk IS NULL) AS failures FROM dim_device_rows
UNION ALL
SELECT 'dim_device' AS table_name, 'device_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE device_id IS NULL) AS failures FROM dim_device_rows
UNION ALL
SELECT 'dim_material' AS table_name, 'material_sk' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE material_sk IS NULL) AS failures FROM dim_material_rows
UNION ALL
SELECT 'dim_material' AS table_name, 'material_code' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE material_code IS NULL) AS failures FROM dim_material_rows
UNION ALL
SELECT 'dim_site' AS table_name, 'site_sk' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE site_sk IS NULL) AS failures FROM dim_site_rows
UNION ALL
SELECT 'dim_site' AS table_name, 'site_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE site_id IS NULL) AS failures FROM dim_site_rows
UNION ALL
SELECT 'agg_throughput_5m' AS table_name, 'reading_count' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE reading_count IS NULL) AS failures FROM throughput_rows
UNION ALL
SELECT 'agg_site_daily' AS table_name, 'total_net_weight_kg' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE total_net_weight_kg IS NULL) AS failures FROM daily_rows
UNION ALL
SELECT 'stg_weigh_readings', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM staged WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
UNION ALL
SELECT 'fact_weighments', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM fact_rows WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_device', 'device_sk', 'unique', (SELECT count(*) FROM (SELECT device_sk FROM dim_device_rows WHERE device_sk IS NOT NULL GROUP BY device_sk HAVING count(*) > 1))
UNION ALL
SELECT 'dim_device', 'device_id', 'unique', (SELECT count(*) FROM (SELECT device_id FROM dim_device_rows WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_material', 'material_sk', 'unique', (SELECT count(*) FROM (SELECT material_sk FROM dim_material_rows WHERE material_sk IS NOT NULL GROUP BY material_sk HAVING count(*) > 1))
UNION ALL
SELECT 'dim_material', 'material_code', 'unique', (SELECT count(*) FROM (SELECT material_code FROM dim_material_rows WHERE material_code IS NOT NULL GROUP BY material_code HAVING count(*) > 1))
UNION ALL
SELECT 'dim_site', 'site_sk', 'unique', (SELECT count(*) FROM (SELECT site_sk FROM dim_site_rows WHERE site_sk IS NOT NULL GROUP BY site_sk HAVING count(*) > 1))
UNION ALL
SELECT 'dim_site', 'site_id', 'unique', (SELECT count(*) FROM (SELECT site_id FROM dim_site_rows WHERE site_id IS NOT NULL GROUP BY site_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_weigh_readings', 'site_id', 'accepted_values', count(*) FILTER (WHERE site_id NOT IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D')) FROM staged
UNION ALL
SELECT 'stg_weigh_readings', 'device_status', 'accepted_values', count(*) FILTER (WHERE device_status NOT IN ('OK', 'CALIB_WARN', 'FAULT')) FROM staged
UNION ALL
SELECT 'stg_weigh_readings', 'shift', 'accepted_values', count(*) FILTER (WHERE shift NOT IN ('DAY', 'EVENING', 'NIGHT')) FROM staged
UNION ALL
SELECT 'stg_weigh_readings', 'gross_weight_kg', 'expression', count(*) FILTER (WHERE NOT (gross_weight_kg >= tare_weight_kg)) FROM staged
