-- The live anomaly counter, drained: equal to the batch report.
WITH flagged AS (
    SELECT device_id,
           coalesce(gross_weight < 1 OR gross_weight > 15000, false) AS out_of_range,
           coalesce(CASE try_cast(CASE WHEN regexp_full_match(trim(split_part(device_id, '-', 3)), '[+-]?[0-9]+')
                                       THEN trim(split_part(device_id, '-', 3)) END AS INTEGER)
                        WHEN 1 THEN 5000 WHEN 2 THEN 10000 WHEN 3 THEN 2000 ELSE 0 END > 0
                    AND gross_weight > CASE try_cast(CASE WHEN regexp_full_match(trim(split_part(device_id, '-', 3)), '[+-]?[0-9]+')
                                       THEN trim(split_part(device_id, '-', 3)) END AS INTEGER)
                        WHEN 1 THEN 5000 WHEN 2 THEN 10000 WHEN 3 THEN 2000 ELSE 0 END, false) AS over_capacity
    FROM silver
)
SELECT device_id, count(*) AS readings,
       count(*) FILTER (WHERE out_of_range) AS out_of_range,
       count(*) FILTER (WHERE over_capacity) AS over_capacity,
       count(*) FILTER (WHERE out_of_range OR over_capacity) AS anomalies
FROM flagged GROUP BY device_id
