-- One spelling per name: lower-case devices, upper-case event types and protocols.
SELECT id, lower(device_name) AS device_name, upper(event_type) AS event_type, upper(protocol) AS protocol
FROM network_logs
