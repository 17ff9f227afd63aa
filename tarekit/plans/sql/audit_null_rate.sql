-- Share of silver rows without an event id against the 1% limit.
SELECT 'null_rate' AS "check",
       coalesce(count(*) FILTER (WHERE event_id IS NULL) / nullif(count(*), 0), 0.0) AS value,
       CAST(0.01 AS DOUBLE) AS threshold,
       coalesce(count(*) FILTER (WHERE event_id IS NULL) / nullif(count(*), 0), 0.0) <= 0.01 AS passed
FROM silver
