-- Net tonnage per site on 2024-03-31, heaviest first.
SELECT site_id, CAST(sum(total_net_weight_kg) AS DECIMAL(38, 3)) AS total_kg
FROM daily_rows WHERE event_date = DATE '2024-03-31' AND site_id IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D')
GROUP BY site_id ORDER BY total_kg DESC, site_id
