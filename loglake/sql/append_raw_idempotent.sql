-- The raw table after loading every row twice under one load identity: each row once.
SELECT id, event_time, device_name, event_type, src_ip, dst_ip, src_port, dst_port, protocol
FROM network_logs
