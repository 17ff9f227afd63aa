-- Unregistered reporting ids that match a registered id once case and blanks are ignored.
WITH reporting AS (SELECT device_id, count(*) AS readings FROM staged GROUP BY device_id),
unregistered AS (
    SELECT * FROM reporting r WHERE NOT EXISTS (SELECT 1 FROM device_registry g WHERE g.device_id = r.device_id)
)
SELECT u.device_id, g.device_id AS registered_device_id, u.readings
FROM unregistered u JOIN device_registry g
  ON upper(regexp_replace(u.device_id, '[ \t\n\x0B\f\r\x{00A0}\x{200B}\x{FEFF}]', '', 'g'))
   = upper(regexp_replace(g.device_id, '[ \t\n\x0B\f\r\x{00A0}\x{200B}\x{FEFF}]', '', 'g'))
