-- Accepted and rejected deliveries and the reject percentage.
SELECT count(*) FILTER (WHERE reject_reason IS NULL) AS bronze_ok,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS bronze_reject,
       coalesce(100.0 * count(*) FILTER (WHERE reject_reason IS NOT NULL) / nullif(count(*), 0), 0.0) AS reject_pct
FROM routed
