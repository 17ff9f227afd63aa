-- Share of deliveries routed to the reject table against the 10% limit.
SELECT 'reject_rate' AS "check",
       coalesce(count(*) FILTER (WHERE reject_reason IS NOT NULL) / nullif(count(*), 0), 0.0) AS value,
       CAST(0.10 AS DOUBLE) AS threshold,
       coalesce(count(*) FILTER (WHERE reject_reason IS NOT NULL) / nullif(count(*), 0), 0.0) <= 0.10 AS passed
FROM routed
