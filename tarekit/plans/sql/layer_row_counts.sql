-- Row counts of every layer side by side.
SELECT
    (SELECT count(*) FROM routed) AS deliveries,
    (SELECT count(*) FROM routed WHERE reject_reason IS NULL) AS bronze_ok,
    (SELECT count(*) FROM routed WHERE reject_reason IS NOT NULL) AS bronze_reject,
    (SELECT count(*) FROM silver) AS silver,
    (SELECT count(*) FROM staged) AS staged,
    (SELECT count(*) FROM staged) AS fact
