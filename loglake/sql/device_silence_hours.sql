-- Hours of the week in which a listed device sent nothing.
SELECT d.device_name, t.event_hour
FROM device_lookup d CROSS JOIN generate_series(TIMESTAMP '2026-02-26 00:00:00', TIMESTAMP '2026-03-04 23:00:00', INTERVAL 1 HOUR) AS t(event_hour)
WHERE NOT EXISTS (
  SELECT 1 FROM network_logs l
  WHERE l.event_time >= t.event_hour AND l.event_time < t.event_hour + INTERVAL 1 HOUR
    AND lower(l.device_name) = d.device_name
)
