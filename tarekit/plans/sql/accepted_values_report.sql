-- Unexpected site, status and shift codes reaching staging.
SELECT 'site_id' AS column_name, site_id AS value, count(*) AS rows FROM staged
WHERE site_id IS NOT NULL AND site_id NOT IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D') GROUP BY site_id
UNION ALL
SELECT 'device_status', device_status, count(*) FROM staged
WHERE device_status IS NOT NULL AND device_status NOT IN ('OK', 'CALIB_WARN', 'FAULT') GROUP BY device_status
UNION ALL
SELECT 'shift', shift, count(*) FROM staged
WHERE shift IS NOT NULL AND shift NOT IN ('DAY', 'EVENING', 'NIGHT') GROUP BY shift
