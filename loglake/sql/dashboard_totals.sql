SELECT event_date, site, device_type, event_type, count(*) AS total_events, count(DISTINCT src_ip) AS distinct_sources
FROM (
    SELECT CAST(event_time AS DATE) AS event_date, coalesce(site, 'unknown') AS site,
           coalesce(l.device_type, 'unknown') AS device_type, coalesce(upper(event_type), 'unknown') AS event_type, src_ip
    FROM network_logs n LEFT JOIN device_lookup l ON l.device_name = lower(n.device_name)
    WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
)
GROUP BY CUBE (event_date, site, device_type, event_type)
