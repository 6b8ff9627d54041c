"""Incidents and address groups on small built rows, against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from conftest import data_dir
from pyspark.sql import functions as F

from loglake import queries as q
from loglake.operators import analytics, incidents, partitioning
from loglake.operators.components import connected_components
from loglake.operators.topology import threat_topology
from loglake.sources.tables import read_table

EVENT = "id long, event_time timestamp_ntz, device_name string, event_type string, src_ip string, dst_ip string"
START = datetime(2026, 3, 1, 23, 0)


def events(spark, rows):
    """Rows of (minutes after 23:00, device, type, source); made up for the tests."""
    return spark.createDataFrame(
        [(at, START + timedelta(minutes=row[0]), *row[1:], "10.0.0.9") for at, row in enumerate(rows)], EVENT
    )


def grouped(links):
    """Address -> (smallest address of its group, size of the group)."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for first in sorted(near):
        if first in out:
            continue
        group, open_ends = {first}, [first]
        while open_ends:
            new = near[open_ends.pop()] - group
            group |= new
            open_ends += new
        out |= {address: (first, len(group)) for address in group}
    return out


def check_topology(found, links):
    want, events_of = grouped(links), Counter(address for link in links for address in set(link))
    got = {r["address"]: (r["group_id"], r["group_size"], r["threat_events"]) for r in found.collect()}
    assert got == {address: (*want[address], events_of[address]) for address in want}


def test_topology_of_the_stored_events(spark):
    def valid(address):
        parts = (address or "").split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)

    for scale in ("sf0.001", "odd"):
        rows = read_table(spark, data_dir(scale), "network_logs").where(
            "event_time >= '2026-02-26' and event_time < '2026-03-05'"
            " and upper(event_type) in ('DROP', 'PORT_SCAN', 'DDOS_DETECTED', 'LOGIN_FAIL')"
        )
        links = [(r[0], r[1]) for r in rows.select("src_ip", "dst_ip").collect() if valid(r[0]) and valid(r[1])]
        check_topology(q.threat_topology(spark, data_dir(scale)), links)


def test_a_chain_of_addresses_is_one_group(spark):
    chain = [f"10.0.{at // 250}.{at % 250}" for at in range(1000)]
    random.Random(3).shuffle(chain)
    links = [*zip(chain, chain[1:]), ("10.9.0.1", "10.9.0.1")]
    rows = [(at, START, "fw-1", "drop", *link) for at, link in enumerate(links)]
    check_topology(threat_topology(spark.createDataFrame(rows, EVENT)), links)


def test_episodes_end_after_exactly_half_an_hour_of_quiet(spark):
    minutes = [0, 29, 58, 59, 89, 118.5, 300]
    found = incidents.threat_episodes(events(spark, [(at, "A", "DROP", "s") for at in minutes] + [(1, "a", "drop", "")]))
    spans = sorted((r["episode_start"], r["episode_end"], r["threat_events"], r["devices"]) for r in found.collect())
    at = [START + timedelta(minutes=m) for m in minutes]
    assert spans == [(at[0], at[3], 4, 1), (at[4], at[5], 2, 1), (at[6], at[6], 1, 1)]


def test_outages_cross_days_and_can_be_open_or_empty(spark):
    down, up = "port_down", "PORT_UP"
    rows = [(0, up), (10, down), (20, down), (3000, down), (4500, up), (4500, down), (4501, up), (4502, up), (9000, down)]
    found = incidents.device_outages(events(spark, [(at, "SW-1", kind, None) for at, kind in rows]))
    got = sorted(((r["outage_start"] - START).seconds // 60 + (r["outage_start"] - START).days * 1440,
                  r["fault_events"], r["outage_seconds"]) for r in found.collect())
    # The failure at the very time of a recovery comes before it, so it belongs to the outage that ends there.
    assert got == [(10, 4, 4490 * 60), (9000, 1, None)]


def test_failures_count_up_to_an_hour_later(spark):
    fail, login = "LOGIN_FAIL", "login_success"
    rows = [(0, "a", fail, "s"), (0, "A", fail, "s"), (30, None, fail, "s"), (0, "x", login, "s"), (60, "x", login, "s")]
    rows += [(61, "x", login, "s"), (90, "y", login, "s"), (91, "y", login, "s"), (10, "y", login, "t"), (60, "b", fail, "s")]
    found = {r["id"]: (r["failed_logins"], r["failed_devices"]) for r in incidents.logins_after_failures(events(spark, rows)).collect()}
    assert found == {4: (3, 1), 5: (2, 1), 6: (2, 1), 7: (1, 1)}


def test_isolation_ranges_of_the_stored_events(spark):
    threats = ("DROP", "PORT_SCAN", "DDOS_DETECTED", "LOGIN_FAIL")
    for scale in ("sf0.001", "odd"):
        rows = read_table(spark, data_dir(scale), "network_logs").where("event_time >= '2026-02-26' and event_time < '2026-03-05'")
        bad, other = Counter(), Counter()
        for address, kind in rows.select("src_ip", "event_type").collect():
            parts = (address or "").split(".")
            if len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts):
                number = int.from_bytes(bytes(map(int, parts)))
                (bad if (kind or "").upper() in threats else other)[number] += 1
        left, want = Counter(bad), {}
        for length in range(32, 7, -1):
            sums = Counter()
            for number, n in left.items():
                sums[number >> (32 - length)] += n
            for prefix, own in sums.items():
                if own * 100 >= bad.total():
                    inside = [sum(n for number, n in all_.items() if number >> (32 - length) == prefix) for all_ in (bad, other)]
                    name = ".".join(map(str, (prefix << (32 - length)).to_bytes(4))) + f"/{length}"
                    want[name] = (own, *inside)
                    left = Counter({number: n for number, n in left.items() if number >> (32 - length) != prefix})
        found = {r["address_range"]: (r["own_events"], r["threat_events"], r["other_events"]) for r in q.isolation_ranges(spark, data_dir(scale)).collect()}
        assert found == want and want


def test_no_threats_give_no_ranges(spark):
    from loglake.operators.topology import isolation_ranges

    assert isolation_ranges(events(spark, [(0, "a", "ALLOW", "10.0.0.1")])).count() == 0


def test_links_of_a_hub_are_not_gathered_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "FREQUENT", 50)
    links = spark.range(1, 401, 1, 4).selectExpr("if(id % 100 = 0, id, 0) as a", "id + 1000 as b")
    counts = links.groupBy("a").agg(F.count("*").alias("n"))
    joined = partitioning.join_per_key(links, counts, "a", "n")
    assert Counter(tuple(row) for row in joined.select("a", "n").collect()) == {(0, 396): 396, **{(a, 1): 1 for a in (100, 200, 300, 400)}}
    assert joined.where("a = 0").select(F.spark_partition_id()).distinct().count() >= 4
    roots = dict(connected_components(links).collect())
    assert len(roots) == 405 and Counter(roots.values()) == {0: 397, 100: 2, 200: 2, 300: 2, 400: 2}


def test_subtotals_are_spread_by_source(spark, monkeypatch):
    monkeypatch.setattr(analytics, "COUNTS_PER_TASK", 2)
    sources = ["10.0.0.1", "10.0.0.1", "10.0.0.2", None]
    logs = events(spark, [(at, "AP-1", kind, source) for at, kind in enumerate(("drop", "DENY")) for source in sources])
    lookup = spark.createDataFrame([("ap-1", None, "wireless")], "device_name string, site string, device_type string")
    totals = analytics.dashboard_totals(logs, lookup)
    # The subtotals of a row are made after the last move by source, so only counts of sources move again.
    assert "Expand" not in totals._jdf.queryExecution().executedPlan().toString()
    found = Counter((r["event_type"], r["total_events"], r["distinct_sources"]) for r in totals.collect())
    assert found == {(None, 8, 2): 8, ("DROP", 4, 2): 8, ("DENY", 4, 2): 8}
