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
), lasting AS (
    SELECT device_name, outage_start, coalesce(outage_end, TIMESTAMP '2026-03-05 00:00:00') AS until
    FROM outages WHERE fault_events > 0
), days AS (
    SELECT CAST(d AS DATE) AS event_date FROM generate_series(TIMESTAMP '2026-02-26', TIMESTAMP '2026-03-04', INTERVAL 1 DAY) t(d)
), seconds AS (
    -- Event times are whole seconds, so a second is down if an outage holds its beginning.
    SELECT device_name, CAST(s AS DATE) AS event_date, count(DISTINCT s) AS down
    FROM (SELECT device_name, unnest(generate_series(outage_start, until - INTERVAL 1 SECOND, INTERVAL 1 SECOND)) AS s FROM lasting
          WHERE device_name IN (SELECT device_name FROM device_lookup))
    GROUP BY 1, 2
), started AS (
    SELECT device_name, CAST(outage_start AS DATE) AS event_date, count(*) AS n FROM lasting GROUP BY 1, 2
)
SELECT event_date, device_name, coalesce(n, 0) AS outages_started, coalesce(down, 0) AS down_seconds,
       1 - coalesce(down, 0) / 86400 AS availability
FROM device_lookup CROSS JOIN days LEFT JOIN seconds USING (device_name, event_date) LEFT JOIN started USING (device_name, event_date)
