-- Tonnage and readings per site, day and material category.
SELECT s.site_id, CAST(f.event_ts AS DATE) AS event_date, m.material_category, count(*) AS readings,
       CAST(sum(f.net_weight_kg) AS DECIMAL(38, 3)) AS net_kg
FROM fact_rows f JOIN dim_site_rows s ON f.site_sk = s.site_sk JOIN dim_material_rows m ON f.material_sk = m.material_sk
GROUP BY 1, 2, 3
