-- The four threshold audits at 2024-04-05 00:00:00 UTC.
SELECT 'reject_rate' AS "check",
       coalesce(count(*) FILTER (WHERE reject_reason IS NOT NULL) / nullif(count(*), 0), 0.0) AS value,
       CAST(0.10 AS DOUBLE) AS threshold,
       coalesce(count(*) FILTER (WHERE reject_reason IS NOT NULL) / nullif(count(*), 0), 0.0) <= 0.10 AS passed
FROM routed
UNION ALL
SELECT 'null_rate', coalesce(count(*) FILTER (WHERE event_id IS NULL) / nullif(count(*), 0), 0.0), 0.01,
       coalesce(count(*) FILTER (WHERE event_id IS NULL) / nullif(count(*), 0), 0.0) <= 0.01
FROM silver
UNION ALL
SELECT 'freshness_lag_s', v, 600, v <= 600
FROM (SELECT CASE WHEN max(ingest_ts) IS NULL THEN 9999.0
                  ELSE date_diff('millisecond', max(timezone('UTC', ingest_ts)), TIMESTAMP '2024-04-05 00:00:00') / 1000.0 END AS v
      FROM silver)
UNION ALL
SELECT 'gold_gap', coalesce((s - f) / nullif(s, 0), 0.0), 0.05, coalesce((s - f) / nullif(s, 0), 0.0) <= 0.05
FROM (SELECT (SELECT count(*) FROM silver) AS s, (SELECT count(*) FROM fact_rows) AS f)
