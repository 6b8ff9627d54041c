-- Alerts for hours and sources reaching 100 threat events among rows on time for streaming.
SELECT date_trunc('hour', event_time) AS event_hour, src_ip, count(*) AS threat_events
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND timezone('UTC', created_at) <= date_trunc('hour', event_time) + INTERVAL 70 MINUTE AND src_ip IS NOT NULL AND upper(event_type) IN ('DROP', 'PORT_SCAN', 'DDOS_DETECTED', 'LOGIN_FAIL')
GROUP BY 1, 2
HAVING count(*) >= 100
