-- Process stops on servers, every row whatever its time.
SELECT id, event_time, device_name, event_type, src_ip
FROM network_logs
WHERE upper(event_type) = 'PROCESS_STOP' AND starts_with(lower(device_name), 'server-')
