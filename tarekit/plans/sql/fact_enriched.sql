-- Fact rows with site name, region and material category.
SELECT f.event_id, s.site_id, s.site_name, s.region, m.material_code, m.material_category,
       f.net_weight_kg, f.device_status, f.is_late, f.event_ts
FROM fact_rows f JOIN dim_site_rows s ON f.site_sk = s.site_sk JOIN dim_material_rows m ON f.material_sk = m.material_sk
