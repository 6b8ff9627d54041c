WITH judged AS (
    SELECT request_id, interval_start, interval_end,
           CASE WHEN interval_start >= interval_end THEN 'bad_interval'
                WHEN date_trunc('hour', interval_start) <> interval_start
                  OR date_trunc('hour', interval_end) <> interval_end THEN 'not_on_hour'
                ELSE 'done' END AS status
    FROM backfill_requests
)
SELECT request_id, status,
       CASE WHEN status = 'done' THEN date_diff('hour', interval_start, interval_end) ELSE 0 END AS hours,
       CASE WHEN status = 'done' THEN (
           SELECT count(*) FROM network_logs
           WHERE event_time >= interval_start AND event_time < interval_end
       ) ELSE 0 END AS events
FROM judged
