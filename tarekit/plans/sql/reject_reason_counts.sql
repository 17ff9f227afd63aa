-- Rejected deliveries per arrival day and reason, with distinct devices.
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date, reject_reason,
       count(*) AS rejects, count(DISTINCT device_id) AS devices
FROM routed WHERE reject_reason IS NOT NULL
GROUP BY 1, 2
