-- Each exact device name with its family under both prefix rule sets.
SELECT device_name,
       CASE WHEN starts_with(lower(device_name), 'firewall-') THEN 'firewall'
            WHEN starts_with(lower(device_name), 'switch-') THEN 'switch'
            WHEN starts_with(lower(device_name), 'server-') THEN 'server'
            ELSE 'other' END AS shipped_type,
       CASE WHEN starts_with(lower(device_name), 'fw-') THEN 'firewall'
            WHEN starts_with(lower(device_name), 'sw-') THEN 'switch'
            WHEN starts_with(lower(device_name), 'server-') THEN 'server'
            ELSE 'unknown' END AS design_type,
       count(*) AS event_count
FROM network_logs
WHERE device_name IS NOT NULL
GROUP BY 1
