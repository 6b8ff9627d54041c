-- Event types outside the known vocabulary.
SELECT upper(event_type) AS event_type, count(*) AS event_count, count(DISTINCT lower(device_name)) AS device_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND event_type IS NOT NULL
  AND upper(event_type) NOT IN ('ALLOW', 'DENY', 'DROP', 'PORT_SCAN', 'DDOS_DETECTED', 'PORT_UP', 'PORT_DOWN',
                                'VLAN_CHANGED', 'MAC_LEARNED', 'LOGIN_SUCCESS', 'LOGIN_FAIL', 'PROCESS_START',
                                'PROCESS_STOP')
GROUP BY 1
