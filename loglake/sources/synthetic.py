"""Synthetic raw events of any size from the device profile.

Every field of row ``id`` is a pure function of (seed, id, field): a 64-bit
xxhash reduced with ``pmod``.  Rows are generated in parallel from
``spark.range`` with no shuffle of the rows: each row draws an index into its
family's devices, numbered in name order, and joins them on (family, index).
The same parameters give the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions.devices import FAMILY_EVENT_TYPES
from loglake.functions.time import ntz
from loglake.session import checkpointed

# Family weights of the device profile, in percent.
FAMILY_WEIGHTS = (("firewall", 40), ("switch", 30), ("server", 30))
# Destination ports and protocols of the device profile.
DST_PORTS = (22, 80, 443, 3306)
PROTOCOLS = ("TCP", "UDP", "ICMP")
# Source ports are drawn from the ephemeral range.
SRC_PORT_MIN, SRC_PORT_MAX = 1024, 65535

_FIELDS = {name: i for i, name in enumerate(
    ("family", "device", "event", "src1", "src2", "src3", "src4", "dst1", "dst2", "dst3", "dst4",
     "sport", "dport", "protocol")
)}


def _draw(seed: int, field: str, modulus) -> Column:
    """Uniform integer in [0, modulus) for the current row and field."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col("id"), F.lit(_FIELDS[field]))
    return F.pmod(h, F.lit(modulus) if isinstance(modulus, int) else modulus)


def _pick(values, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _ipv4(seed: int, prefix: str) -> Column:
    return F.concat_ws(".", *[_draw(seed, f"{prefix}{i}", 256).cast("string") for i in range(1, 5)])


def numbered_devices(lookup: DataFrame) -> DataFrame:
    """(device_type, device_idx, device_name): each family's lower-cased names numbered 0.. in name order."""
    names = (
        lookup.where(F.col("device_type").isin([f for f, _ in FAMILY_WEIGHTS]))
        .select("device_type", F.lower("device_name").alias("device_name"))
        .dropDuplicates()
    )
    order = Window.partitionBy("device_type").orderBy("device_name")
    return names.withColumn("device_idx", (F.row_number().over(order) - 1).cast("bigint"))


def synthesize_logs(spark: SparkSession, lookup: DataFrame, n: int, start: str, rate: int = 100,
                    seed: int = 0) -> DataFrame:
    """``n`` typed raw events: ids 0..n-1, ``rate`` rows per second from ``start``."""
    u = _draw(seed, "family", 100)
    family, edge = None, 0
    for name, weight in FAMILY_WEIGHTS:
        edge += weight
        family = F.when(u < edge, F.lit(name)) if family is None else family.when(u < edge, F.lit(name))
    types = F.create_map(*[x for fam, t in FAMILY_EVENT_TYPES.items() for x in (F.lit(fam), F.array(*map(F.lit, t)))])
    rows = spark.range(n).select(
        "id",
        family.alias("device_type"),
        (ntz(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.floor(F.col("id") / rate))).alias("event_time"),
    )
    numbered = checkpointed(numbered_devices(lookup))
    sizes = F.broadcast(numbered.groupBy("device_type").agg(F.count(F.lit(1)).alias("_n_devices")))
    drawn = rows.join(sizes, "device_type").withColumn("device_idx", _draw(seed, "device", F.col("_n_devices")))
    joined = drawn.join(numbered, ["device_type", "device_idx"])
    event_types = types[F.col("device_type")]
    return joined.select(
        "id",
        "event_time",
        "device_name",
        F.element_at(event_types, (_draw(seed, "event", F.size(event_types)) + 1).cast("int")).alias("event_type"),
        _ipv4(seed, "src").alias("src_ip"),
        _ipv4(seed, "dst").alias("dst_ip"),
        (F.lit(SRC_PORT_MIN) + _draw(seed, "sport", SRC_PORT_MAX - SRC_PORT_MIN + 1)).cast("int").alias("src_port"),
        _pick(DST_PORTS, _draw(seed, "dport", len(DST_PORTS)).cast("int")).cast("int").alias("dst_port"),
        _pick(PROTOCOLS, _draw(seed, "protocol", len(PROTOCOLS)).cast("int")).alias("protocol"),
    )
