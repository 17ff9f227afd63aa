-- Headline figures over the four sites at the run clock 2024-04-05 00:00:00.
SELECT count(*) AS total_readings,
       CAST(sum(f.net_weight_kg) AS DECIMAL(38, 3)) AS total_net_kg,
       CAST((2 * CAST(sum(f.net_weight_kg) * 1000 AS HUGEINT) + count(*)) // nullif(2 * count(*), 0) / 1000 AS DECIMAL(12, 3)) AS avg_net_kg,
       count(*) FILTER (WHERE f.device_status = 'FAULT') AS fault_count,
       count(*) FILTER (WHERE f.is_late) AS late_count,
       CAST(floor(date_diff('microsecond', max(f.ingest_ts), TIMESTAMP '2024-04-05 00:00:00') / 1000000) AS BIGINT) AS freshness_lag_s
FROM fact_rows f JOIN dim_site_rows s ON f.site_sk = s.site_sk
WHERE s.site_id IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D')
