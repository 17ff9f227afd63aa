-- Quality outcomes of silver readings per site.
SELECT site_id, count(*) AS readings,
       count(*) FILTER (WHERE NOT dq_gross_ok) AS gross_out_of_range,
       count(*) FILTER (WHERE NOT dq_net_matches) AS net_mismatch,
       count(*) FILTER (WHERE dq_net_matches IS NULL) AS net_unknown,
       count(*) FILTER (WHERE event_ts IS NULL) AS time_unknown,
       count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE dq_gross_ok AND dq_net_matches) AS staged
FROM silver GROUP BY site_id
