-- Events and distinct sources per hour, upper-cased protocol and destination port,
-- flagged whether the allow list permits the pair and whether the port is valid.
WITH counts AS (
  SELECT date_trunc('hour', event_time) AS event_hour, upper(protocol) AS protocol, dst_port,
         count(*) AS event_count, count(DISTINCT src_ip) AS distinct_sources
  FROM network_logs
  WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
    AND protocol IS NOT NULL AND dst_port IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT c.event_hour, c.protocol, c.dst_port, c.event_count, c.distinct_sources,
       EXISTS (SELECT 1 FROM allowed_ports a
               WHERE upper(a.protocol) = c.protocol AND CAST(a.dst_port AS INTEGER) = c.dst_port) AS is_allowed,
       c.dst_port BETWEEN 1 AND 65535 AS port_in_range
FROM counts c
