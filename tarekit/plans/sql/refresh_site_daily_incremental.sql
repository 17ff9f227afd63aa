-- Daily rollup built at 2024-03-18 and refreshed at 2024-04-05: site-days
-- holding a reading above the first run's high-water mark carry the second
-- run's stamp.
WITH mark AS (SELECT max(silver_ts) AS m FROM staged WHERE silver_ts <= TIMESTAMP '2024-03-18 00:00:00'),
touched AS (
    SELECT DISTINCT site_id, CAST(event_ts AS DATE) AS event_date
    FROM staged, mark WHERE m IS NULL OR silver_ts > m
)
SELECT d.site_id, d.event_date, d.total_readings, d.total_net_weight_kg, d.avg_net_weight_kg, d.max_net_weight_kg,
       d.active_devices, d.distinct_materials, d.fault_readings, d.late_readings,
       CASE WHEN EXISTS (SELECT 1 FROM touched x WHERE x.site_id IS NOT DISTINCT FROM d.site_id
                         AND x.event_date IS NOT DISTINCT FROM d.event_date)
            THEN TIMESTAMP '2024-04-05 00:00:00' ELSE TIMESTAMP '2024-03-18 00:00:00' END AS refreshed_at
FROM daily_rows d
