WITH span AS (
    SELECT id, event_time, device_name, src_ip, upper(event_type) AS event_type FROM network_logs
    WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
      AND src_ip <> ''
)
SELECT s.id, s.event_time, s.device_name, s.src_ip, count(*) AS failed_logins,
       count(DISTINCT lower(f.device_name)) AS failed_devices
FROM span s JOIN span f
  ON f.src_ip = s.src_ip AND f.event_time >= s.event_time - INTERVAL 1 HOUR AND f.event_time < s.event_time
WHERE s.event_type = 'LOGIN_SUCCESS' AND f.event_type = 'LOGIN_FAIL'
GROUP BY s.id, s.event_time, s.device_name, s.src_ip
