-- Raw events of [2026-03-01, 2026-03-02).
SELECT id, event_time, device_name, event_type, src_ip, dst_ip, src_port, dst_port, protocol
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-03-01 00:00:00' AND event_time < TIMESTAMP '2026-03-02 00:00:00'
