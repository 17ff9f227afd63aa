-- Recent throughput with one column per site, 0 where absent.
SELECT window_start,
       coalesce(sum(reading_count) FILTER (WHERE site_id = 'SITE_A'), 0) AS "SITE_A",
       coalesce(sum(reading_count) FILTER (WHERE site_id = 'SITE_B'), 0) AS "SITE_B",
       coalesce(sum(reading_count) FILTER (WHERE site_id = 'SITE_C'), 0) AS "SITE_C",
       coalesce(sum(reading_count) FILTER (WHERE site_id = 'SITE_D'), 0) AS "SITE_D"
FROM recent_rows GROUP BY window_start
