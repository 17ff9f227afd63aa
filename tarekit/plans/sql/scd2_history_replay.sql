-- Device history after one snapshot run per day from 2024-03-05 to
-- 2024-04-05, in closed form: at each cutoff a device's state is its latest
-- staged reading before the cutoff; every new latest time opens a version.
WITH cutoffs AS (
    SELECT generate_series AS t FROM generate_series(TIMESTAMP '2024-03-05', TIMESTAMP '2024-04-05', INTERVAL 1 DAY)
),
latest AS (
    SELECT c.t, s.device_id, s.site_id, s.device_status, s.silver_ts AS u
    FROM cutoffs c JOIN staged s ON s.silver_ts < c.t
    QUALIFY row_number() OVER (PARTITION BY c.t, s.device_id
                               ORDER BY s.silver_ts DESC, s.event_ts DESC NULLS LAST, s.event_id DESC) = 1
),
first_seen AS (SELECT device_id, min(t) AS t_first FROM latest GROUP BY device_id),
opened AS (SELECT * FROM device_versions WHERE valid_to IS NULL),
closed AS (SELECT * FROM device_versions WHERE valid_to IS NOT NULL),
kept_open AS (
    -- stored open versions of devices present at the first cutoff stay open
    -- until a newer latest time appears
    SELECT o.device_id, max(o.updated_at) AS u0
    FROM opened o JOIN first_seen f ON o.device_id = f.device_id AND f.t_first = TIMESTAMP '2024-03-05'
    GROUP BY o.device_id
),
versions AS (
    SELECT l.device_id, l.u, arg_min(l.site_id, l.t) AS site_id, arg_min(l.device_status, l.t) AS device_status
    FROM latest l LEFT JOIN kept_open k ON l.device_id = k.device_id
    WHERE k.u0 IS NULL OR l.u > k.u0
    GROUP BY l.device_id, l.u
),
ordered AS (
    SELECT *, lead(u) OVER (PARTITION BY device_id ORDER BY u) AS next_u,
           row_number() OVER (PARTITION BY device_id ORDER BY u) AS n
    FROM versions
),
stored_end AS (
    SELECT device_id, max(valid_to) AS last_end FROM (
        SELECT device_id, valid_to FROM closed
        UNION ALL
        SELECT o.device_id, TIMESTAMP '2024-03-05' FROM opened o
        LEFT JOIN first_seen f ON o.device_id = f.device_id
        WHERE f.t_first IS NULL OR f.t_first > TIMESTAMP '2024-03-05'
    ) GROUP BY device_id
)
SELECT scd_id, device_id, site_id, device_status, max_capacity_kg, calibration_state, updated_at, valid_from, valid_to
FROM closed
UNION ALL
SELECT o.scd_id, o.device_id, o.site_id, o.device_status, o.max_capacity_kg, o.calibration_state, o.updated_at,
       o.valid_from,
       CASE WHEN f.t_first IS NULL OR f.t_first > TIMESTAMP '2024-03-05' THEN TIMESTAMP '2024-03-05'
            ELSE (SELECT min(l.u) FROM latest l WHERE l.device_id = o.device_id AND l.u > o.updated_at) END
FROM opened o LEFT JOIN first_seen f ON o.device_id = f.device_id
UNION ALL
SELECT md5(v.device_id || '|' || strftime(v.u, '%Y-%m-%dT%H:%M:%S.%f')), v.device_id, v.site_id, v.device_status,
       CAST(CASE try_cast(CASE WHEN regexp_full_match(trim(split_part(v.device_id, '-', 3)), '[+-]?[0-9]+')
                               THEN trim(split_part(v.device_id, '-', 3)) END AS INTEGER)
            WHEN 1 THEN 5000 WHEN 2 THEN 10000 WHEN 3 THEN 2000 ELSE 0 END AS INTEGER),
       CASE v.device_status WHEN 'OK' THEN 'CALIBRATED' WHEN 'CALIB_WARN' THEN 'DUE_SOON'
                            WHEN 'FAULT' THEN 'UNCALIBRATED' END,
       v.u,
       CASE WHEN v.n = 1 AND k.u0 IS NULL THEN greatest(v.u, coalesce(e.last_end, v.u)) ELSE v.u END,
       v.next_u
FROM ordered v LEFT JOIN kept_open k ON v.device_id = k.device_id LEFT JOIN stored_end e ON v.device_id = e.device_id
