-- Stored device family, else the family from the fw-/sw-/server- prefix rules.
SELECT id, coalesce(device_type,
       CASE WHEN starts_with(lower(device_name), 'fw-') THEN 'firewall'
            WHEN starts_with(lower(device_name), 'sw-') THEN 'switch'
            WHEN starts_with(lower(device_name), 'server-') THEN 'server'
            ELSE 'unknown' END) AS device_type
FROM network_logs
