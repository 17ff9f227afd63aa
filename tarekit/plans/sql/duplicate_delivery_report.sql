-- Deliveries, distinct readings, repeats and widest repeat gap per device.
WITH per_event AS (
    SELECT device_id, event_id, count(*) AS n,
           floor(date_diff('microsecond', min(ingest_ts), max(ingest_ts)) / 1000000) AS gap
    FROM accepted GROUP BY device_id, event_id
)
SELECT device_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS distinct_events,
       CAST(sum(n) - count(*) AS BIGINT) AS repeat_deliveries, CAST(coalesce(max(gap), 0) AS BIGINT) AS max_repeat_gap_s
FROM per_event GROUP BY device_id
