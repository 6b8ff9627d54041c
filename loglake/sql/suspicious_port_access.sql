-- Protocol and port pairs outside the allowed list with at least ten hits in an hour.
SELECT date_trunc('hour', l.event_time) AS event_hour, upper(l.protocol) AS protocol, l.dst_port,
       count(*) AS hits, count(DISTINCT l.src_ip) AS distinct_sources
FROM network_logs l
WHERE l.event_time >= TIMESTAMP '2026-02-26 00:00:00' AND l.event_time < TIMESTAMP '2026-03-05 00:00:00'
  AND l.protocol IS NOT NULL AND l.dst_port IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM allowed_ports a WHERE a.protocol = upper(l.protocol) AND a.dst_port = l.dst_port)
GROUP BY 1, 2, 3
HAVING count(*) >= 10
