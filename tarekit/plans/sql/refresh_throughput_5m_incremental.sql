-- Five-minute rollup built at 2024-03-18 and refreshed at 2024-04-05: groups
-- holding a reading above the first run's high-water mark carry the second
-- run's stamp.
WITH mark AS (SELECT max(silver_ts) AS m FROM staged WHERE silver_ts <= TIMESTAMP '2024-03-18 00:00:00'),
touched AS (
    SELECT DISTINCT site_id, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start
    FROM staged, mark WHERE m IS NULL OR silver_ts > m
)
SELECT t.site_id, t.window_start, t.window_end, t.reading_count, t.total_net_weight_kg, t.avg_net_weight_kg,
       t.fault_count, t.late_count,
       CASE WHEN EXISTS (SELECT 1 FROM touched x WHERE x.site_id IS NOT DISTINCT FROM t.site_id
                         AND x.window_start IS NOT DISTINCT FROM t.window_start)
            THEN TIMESTAMP '2024-04-05 00:00:00' ELSE TIMESTAMP '2024-03-18 00:00:00' END AS refreshed_at
FROM throughput_rows t
