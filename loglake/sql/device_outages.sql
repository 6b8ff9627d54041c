WITH steps AS (
    SELECT lower(device_name) AS device_name, event_time,
           CASE WHEN upper(event_type) IN ('PORT_DOWN', 'PORT_UP') THEN 'port' ELSE 'process' END AS kind,
           CASE WHEN upper(event_type) IN ('PORT_DOWN', 'PROCESS_STOP') THEN 0 ELSE 1 END AS recovery
    FROM network_logs
    WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
      AND device_name IS NOT NULL
      AND upper(event_type) IN ('PORT_DOWN', 'PORT_UP', 'PROCESS_STOP', 'PROCESS_START')
), numbered AS (
    SELECT *, sum(recovery) OVER (PARTITION BY device_name, kind ORDER BY event_time, recovery
                                  ROWS UNBOUNDED PRECEDING) - recovery AS outage
    FROM steps
), outages AS (
    SELECT device_name, kind, outage, min(event_time) FILTER (recovery = 0) AS outage_start,
           min(event_time) FILTER (recovery = 1) AS outage_end, count(*) FILTER (recovery = 0) AS fault_events
    FROM numbered GROUP BY device_name, kind, outage
)
SELECT device_name, kind, outage_start, outage_end, fault_events,
       CAST(floor(epoch_us(outage_end - outage_start) / 1000000) AS BIGINT) AS outage_seconds
FROM outages WHERE fault_events > 0
