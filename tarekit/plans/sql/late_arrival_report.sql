-- Late readings per site and day with the worst lag in whole seconds.
SELECT site_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS late_readings,
       count(DISTINCT device_id) AS devices,
       CAST(max(floor(date_diff('microsecond', event_ts, ingest_ts) / 1000000)) AS BIGINT) AS max_lag_s
FROM silver WHERE is_late GROUP BY 1, 2
