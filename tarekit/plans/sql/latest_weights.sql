-- The 500 newest weighments at the four sites.
SELECT f.event_id, f.net_weight_kg, m.material_code
FROM fact_rows f JOIN dim_site_rows s ON f.site_sk = s.site_sk JOIN dim_material_rows m ON f.material_sk = m.material_sk
WHERE s.site_id IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D')
ORDER BY f.event_ts DESC NULLS LAST, f.event_id LIMIT 500
