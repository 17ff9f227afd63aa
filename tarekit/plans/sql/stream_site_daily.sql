-- The live daily rollup, drained: the daily rollup without its load stamp.
SELECT site_id, event_date, total_readings, total_net_weight_kg, avg_net_weight_kg, max_net_weight_kg,
       active_devices, distinct_materials, fault_readings, late_readings
FROM daily_rows
