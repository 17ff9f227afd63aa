-- Age of the newest silver arrival at 2024-04-05 00:00:00 UTC against 600 s.
WITH n AS (SELECT max(timezone('UTC', ingest_ts)) AS newest FROM silver),
v AS (SELECT CASE WHEN newest IS NULL THEN 9999.0
                  ELSE date_diff('millisecond', newest, TIMESTAMP '2024-04-05 00:00:00') / 1000.0 END AS value FROM n)
SELECT 'freshness_lag_s' AS "check", CAST(value AS DOUBLE) AS value, CAST(600 AS DOUBLE) AS threshold, value <= 600 AS passed FROM v
