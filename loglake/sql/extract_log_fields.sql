-- The eight fields of each log line under the ingest patterns, with a matched flag.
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
SELECT *, (event_time <> '' OR device_name <> '' OR event_type <> '' OR src_ip <> '' OR dst_ip <> '' OR src_port <> '' OR dst_port <> '' OR protocol <> '') AS matched FROM fields
