-- Daily rollup left by one refresh per day: each group carries the first
-- daily cutoff after its newest reading.
SELECT d.site_id, d.event_date, d.total_readings, d.total_net_weight_kg, d.avg_net_weight_kg, d.max_net_weight_kg,
       d.active_devices, d.distinct_materials, d.fault_readings, d.late_readings,
       greatest(date_trunc('day', n.newest) + INTERVAL 1 DAY, TIMESTAMP '2024-03-05 00:00:00') AS refreshed_at
FROM daily_rows d
JOIN (SELECT site_id, CAST(event_ts AS DATE) AS event_date, max(silver_ts) AS newest FROM staged GROUP BY 1, 2) n
  ON d.site_id IS NOT DISTINCT FROM n.site_id AND d.event_date IS NOT DISTINCT FROM n.event_date
