-- Ingest outcome of every log line: ok, unmatched or the first refusal reason.
WITH fields AS (
  SELECT value,
         left(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), 1024) AS event_time,
         left(regexp_extract(value, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s+([^\s]+)', 1), 1024) AS device_name,
         left(regexp_extract(value, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s+[^\s]+\s+([^\s]+)', 1), 1024) AS event_type,
         left(regexp_extract(value, 'src=([0-9\.]+)', 1), 1024) AS src_ip,
         left(regexp_extract(value, 'dst=([0-9\.]+)', 1), 1024) AS dst_ip,
         left(regexp_extract(value, 'sport=(\d+)', 1), 1024) AS src_port,
         left(regexp_extract(value, 'dport=(\d+)', 1), 1024) AS dst_port,
         left(regexp_extract(value, 'protocol=([A-Za-z0-9]+)', 1), 1024) AS protocol
  FROM log_lines
)
SELECT value, CASE WHEN NOT (event_time <> '' OR device_name <> '' OR event_type <> '' OR src_ip <> '' OR dst_ip <> '' OR src_port <> '' OR dst_port <> '' OR protocol <> '') THEN 'unmatched'
            WHEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_event_time'
            WHEN (src_port <> '' AND TRY_CAST(src_port AS INTEGER) IS NULL)
              OR (dst_port <> '' AND TRY_CAST(dst_port AS INTEGER) IS NULL) THEN 'bad_port'
            WHEN length(device_name) > 100 OR length(event_type) > 50 OR length(src_ip) > 50
              OR length(dst_ip) > 50 OR length(protocol) > 20 THEN 'too_long'
            ELSE 'ok' END AS outcome FROM fields
