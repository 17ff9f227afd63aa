-- Device time text and its instant, truncated to whole seconds.
SELECT kafka_partition, kafka_offset, event_ts AS event_ts_raw,
       timezone('UTC', CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN try_strptime(
           substr(event_ts, 1, 10) || ' ' || substr(event_ts, 12, 8)
           || CASE WHEN regexp_extract(event_ts, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00'
                   ELSE regexp_extract(event_ts, '([+-]\d{2}:\d{2})$', 1) END,
           '%Y-%m-%d %H:%M:%S%z') END) AS event_ts
FROM decoded
