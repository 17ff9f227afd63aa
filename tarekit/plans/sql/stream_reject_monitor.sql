-- Accepted and rejected deliveries per broker-time hour.
SELECT date_trunc('hour', timezone('UTC', ingest_ts)) AS hour_start,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) / count(*) AS reject_rate
FROM routed GROUP BY 1
