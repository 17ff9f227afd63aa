-- Staged readings whose shift disagrees with their UTC hour, per device.
SELECT device_id, count(*) AS readings,
       count(*) FILTER (WHERE shift IS DISTINCT FROM CASE
           WHEN hour(event_ts) >= 6 AND hour(event_ts) < 14 THEN 'DAY'
           WHEN hour(event_ts) >= 14 AND hour(event_ts) < 22 THEN 'EVENING'
           ELSE 'NIGHT' END) AS mismatched
FROM staged WHERE event_ts IS NOT NULL GROUP BY device_id
