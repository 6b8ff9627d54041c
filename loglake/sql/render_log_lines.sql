-- Each raw event in the devices' wire format; NULL renders as empty text.
SELECT id,
       coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), '') || ' ' || coalesce(device_name, '') || ' '
       || coalesce(event_type, '') || ' src=' || coalesce(src_ip, '') || ' dst=' || coalesce(dst_ip, '')
       || ' sport=' || coalesce(CAST(src_port AS VARCHAR), '') || ' dport=' || coalesce(CAST(dst_port AS VARCHAR), '')
       || ' protocol=' || coalesce(protocol, '') AS line
FROM network_logs
