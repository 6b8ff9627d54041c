"""Operators on small built rows, checked against brute-force Python.

The rows include a source holding a third of all events, NULL keys and
repeated rows, so skew handling and NULL rules are exercised directly.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

EVENT_DDL = (
    "event_time timestamp_ntz, device_name string, event_type string, src_ip string, dst_ip string, "
    "src_port int, dst_port int, protocol string"
)

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _events():
    """Made-up events: a hot scanner, a source just under the port threshold, NULLs and repeats."""
    rows = []
    for i in range(300):  # hot source: one third of all rows, 60 ports in one hour
        rows.append((T0 + dt.timedelta(seconds=i), "fw-1", "PORT_SCAN", "10.0.0.9", f"10.1.0.{i % 7}",
                     40000, 1000 + i % 60, "TCP"))
    for i in range(200):  # 49 ports only
        rows.append((T0 + dt.timedelta(seconds=i), "fw-1", "DROP", "10.0.0.2", "10.1.0.1", 40000, 2000 + i % 49, "TCP"))
    for i in range(120):  # 60 ports, but split over two hours
        hour = dt.timedelta(hours=i % 2)
        rows.append((T0 + hour + dt.timedelta(seconds=i), "sw-2", "PORT_UP", "10.0.0.3", "10.1.0.2", 1, 3000 + i % 60,
                     "UDP"))
    for i in range(200):  # background traffic
        rows.append((T0 + dt.timedelta(seconds=i), "srv-3", "LOGIN_FAIL", f"172.16.0.{i % 50}", "10.1.0.3", 5000, 22,
                     "TCP"))
    rows += [(T0, "fw-1", "DROP", None, "10.1.0.1", 1, 80, "TCP")] * 70  # NULL source
    rows += [(T0, "fw-1", "DROP", "10.0.0.4", "10.1.0.1", 1, None, "TCP")] * 60  # NULL port
    rows += [rows[0]] * 50  # repeated rows count separately
    return rows


def test_port_scan_sources_matches_brute_force(spark):
    from loglake.operators.analytics import port_scan_sources

    rows = _events()
    got = {(r["event_hour"], r["src_ip"]): (r["distinct_ports"], r["distinct_targets"], r["events"])
           for r in port_scan_sources(spark.createDataFrame(rows, EVENT_DDL), 50).collect()}
    ports, targets, events = defaultdict(set), defaultdict(set), Counter()
    for t, _, _, src, dst, _, dport, _ in rows:
        if src is None or dport is None:
            continue
        key = (t.replace(minute=0, second=0), src)
        ports[key].add(dport)
        targets[key].add(dst)
        events[key] += 1
    want = {k: (len(ports[k]), len(targets[k]), events[k]) for k in ports if len(ports[k]) >= 50}
    assert got == want
    assert set(want) == {(T0, "10.0.0.9")}


def test_heavy_hitters_with_a_hot_source_spread_over_partitions(spark):
    from loglake.operators.approx import heavy_hitters_daily

    rows = _events()
    df = spark.createDataFrame(rows, EVENT_DDL).repartition(6)
    got = {(r["event_date"], r["src_ip"]): r["est_count"] for r in heavy_hitters_daily(df, 0.01).collect()}
    per_day = Counter()
    per_src = Counter()
    for t, _, _, src, *_ in rows:
        if src is not None:
            per_day[t.date()] += 1
            per_src[(t.date(), src)] += 1
    want = {k: n for k, n in per_src.items() if n >= 0.01 * per_day[k[0]]}
    assert got == want


def test_spread_rows_only_splits_narrow_inputs(spark):
    from loglake.operators.partitioning import spread_rows

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread_rows(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread_rows(wide) is wide
    assert sorted(r[0] for r in spread_rows(narrow).collect()) == list(range(1000))


def test_device_silence_hours_matches_brute_force(spark):
    from loglake.operators.analytics import device_silence_hours

    start, end = "2026-03-01 00:00:00", "2026-03-01 06:00:00"
    # Made-up activity: fw-1 busy in hours 0 and 3, SW-2 (upper case in the log) in hour 5, srv-3 never.
    rows = [
        (T0.replace(hour=0), "fw-1"), (T0.replace(hour=0, minute=5), "fw-1"), (T0.replace(hour=3), "fw-1"),
        (T0.replace(hour=5), "SW-2"), (T0.replace(hour=7), "srv-3"), (T0.replace(hour=2), None),
        (T0.replace(hour=1), "unlisted-9"),
    ]
    logs = spark.createDataFrame(rows, "event_time timestamp_ntz, device_name string")
    lookup = spark.createDataFrame([("fw-1", "firewall"), ("sw-2", "switch"), ("srv-3", "server")],
                                   "device_name string, device_type string")
    got = {(r["device_name"], r["event_hour"].hour) for r in device_silence_hours(logs, lookup, start, end).collect()}
    active = {("fw-1", 0), ("fw-1", 3), ("sw-2", 5)}
    want = {(d, h) for d in ("fw-1", "sw-2", "srv-3") for h in range(6)} - active
    assert got == want


def test_protocol_port_mix_matches_brute_force(spark):
    from loglake.operators.analytics import hourly_protocol_port_mix

    rows = _events()
    rows += [(T0, "fw-1", "DROP", "10.0.0.5", "10.1.0.1", 1, 70000, "tcp")] * 3  # out of range, lower case
    rows += [(T0, "fw-1", "DROP", "10.0.0.5", "10.1.0.1", 1, 22, None)] * 2  # NULL protocol
    logs = spark.createDataFrame(rows, EVENT_DDL).repartition(5)
    allowed = spark.createDataFrame([("tcp", 22), ("TCP", 22), ("UDP", 53)], "protocol string, dst_port int")
    got = {(r["event_hour"], r["protocol"], r["dst_port"]): (r["event_count"], r["distinct_sources"],
                                                             r["is_allowed"], r["port_in_range"])
           for r in hourly_protocol_port_mix(logs, allowed).collect()}
    counts, sources = Counter(), defaultdict(set)
    for t, _, _, src, _, _, dport, proto in rows:
        if proto is None or dport is None:
            continue
        key = (t.replace(minute=0, second=0), proto.upper(), dport)
        counts[key] += 1
        if src is not None:
            sources[key].add(src)
    want = {k: (n, len(sources[k]), (k[1], k[2]) in {("TCP", 22), ("UDP", 53)}, 1 <= k[2] <= 65535)
            for k, n in counts.items()}
    assert got == want
    assert got[(T0, "TCP", 70000)] == (3, 1, False, False)
    assert got[(T0, "TCP", 22)][2] is True


def test_device_type_drift_matches_brute_force(spark):
    from loglake.operators.analytics import device_type_drift

    t = T0
    rows = [
        (t, "fw-1", "firewall"), (t, "FW-1", "firewall"),  # agrees with the master
        (t, "fw-1", "switch"), (t.replace(hour=12), "FW-1 ", "switch"),  # drift; the padded name is unlisted
        (t.replace(hour=11), "Fw-1", " Switch "),  # drift, mixed case and padding in the family
        (t, "sw-2", None), (t, "sw-2", ""),  # no stored family: nothing to compare
        (t, "unlisted-9", "router"),  # not in the master table
        (t, None, "router"),
    ] + [(t, "srv-3", "router")] * 40  # a repeated drifting row counts each time
    logs = spark.createDataFrame(rows, "event_time timestamp_ntz, device_name string, device_type string")
    lookup = spark.createDataFrame(
        [("fw-1", "firewall", "north"), ("fw-1", "firewall", "north"), ("sw-2", "switch", None),
         ("srv-3", "server", "east")],
        "device_name string, device_type string, site string",
    )
    got = {(r["device_name"], r["stored_type"], r["master_type"]): (r["event_count"], r["first_seen"], r["last_seen"])
           for r in device_type_drift(logs, lookup).collect()}
    master = {"fw-1": "firewall", "sw-2": "switch", "srv-3": "server"}
    seen = defaultdict(list)
    for when, name, family in rows:
        if name is None or family is None or family.strip() == "":
            continue
        name, family = name.lower(), family.strip().lower()
        if name in master and master[name] != family:
            seen[(name, family, master[name])].append(when)
    want = {k: (len(v), min(v), max(v)) for k, v in seen.items()}
    assert got == want
    assert want[("fw-1", "switch", "firewall")][0] == 2
    assert set(want) == {("fw-1", "switch", "firewall"), ("srv-3", "router", "server")}
