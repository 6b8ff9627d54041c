-- Devices whose stored family (newer loads) differs from the family in the device master table.
WITH pairs AS (
  SELECT lower(device_name) AS device_name, lower(trim(device_type)) AS stored_type, count(*) AS event_count,
         min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM network_logs
  WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
    AND device_name IS NOT NULL AND device_type IS NOT NULL AND trim(device_type) <> ''
  GROUP BY 1, 2
), master AS (
  SELECT DISTINCT device_name, lower(device_type) AS master_type FROM device_lookup
)
SELECT p.device_name, p.stored_type, m.master_type, p.event_count, p.first_seen, p.last_seen
FROM pairs p JOIN master m ON p.device_name = m.device_name
WHERE p.stored_type IS DISTINCT FROM m.master_type
