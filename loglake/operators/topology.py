"""Groups of addresses that threat events connect, and the networks they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.devices import THREAT_TYPES
from loglake.operators.components import connected_components
from loglake.operators.marts import filter_threat_events
from loglake.operators.partitioning import join_per_key
from loglake.session import checkpointed

_PART = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"^{_PART}(\.{_PART}){{3}}\z"


def is_ipv4(address: Column | str) -> Column:
    """Whether a text is four dot-separated numbers of one to three digits, each at most 255."""
    return (F.col(address) if isinstance(address, str) else address).rlike(_IPV4)


def threat_topology(logs: DataFrame) -> DataFrame:
    """(address, group_id, group_size, threat_events) of every address in a threat event.

    A threat event between two valid addresses links them, and a group holds
    all addresses that a chain of links connects; its id is its smallest
    address.  Events are counted per pair of addresses first, so a flood
    between two hosts is one row from then on.
    """
    ends = filter_threat_events(logs).where(is_ipv4("src_ip") & is_ipv4("dst_ip"))
    pairs = checkpointed(
        ends.groupBy(F.least("src_ip", "dst_ip").alias("a"), F.greatest("src_ip", "dst_ip").alias("b"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    both = F.when(F.col("a") == F.col("b"), F.array("a")).otherwise(F.array("a", "b"))
    addresses = pairs.select(F.explode(both).alias("address"), "events").groupBy("address").agg(
        F.sum("events").alias("threat_events")
    )
    roots = connected_components(pairs).withColumnRenamed("node", "address")
    grouped = checkpointed(addresses.join(roots, "address", "left").withColumn("group_id", F.coalesce("root", "address")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return join_per_key(grouped, sizes, "group_id", "group_size").select("address", "group_id", "group_size", "threat_events")


def _number(address: str) -> Column:
    """An IPv4 address as a number; leading zeros don't matter."""
    parts = F.split(address, r"\.")
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part.cast("bigint"))


def isolation_ranges(logs: DataFrame, shortest: int = 8) -> DataFrame:
    """The smallest networks that send a hundredth of all threat events or more, with their other traffic.

    Events are counted per address.  From single addresses up to networks with a
    prefix of ``shortest`` bits, counts of neighbouring ranges are added up, and a
    range that reaches the threshold is listed and leaves the rest.  So there are
    a hundred ranges at most.  Returns address_range, own_events (in no smaller
    range listed), threat_events (all in the range) and other_events.
    """
    threat = F.coalesce(F.upper("event_type").isin(list(THREAT_TYPES)), F.lit(False))
    counts = checkpointed(
        logs.where(is_ipv4("src_ip")).groupBy(_number("src_ip").alias("address")).agg(
            F.count_if(threat).alias("threats"), F.count_if(~threat).alias("others")
        )
    )
    total = counts.agg(F.sum("threats")).first()[0] or 0
    rest, listed = counts.where("threats > 0").select(F.col("address").alias("prefix"), F.col("threats").alias("own")), []
    for length in range(32, shortest - 1, -1) if total else []:
        large = F.col("own") * 100 >= total
        listed += [(length, row["prefix"], row["own"]) for row in rest.where(large).collect()]
        rest = checkpointed(rest.where(~large).groupBy(F.shiftright("prefix", 1).alias("prefix")).agg(F.sum("own").alias("own")))
    ranges = logs.sparkSession.createDataFrame(listed, "length int, prefix long, own_events long")
    lengths = F.array(*map(F.lit, sorted({row[0] for row in listed}))).cast("array<int>")
    inside = counts.select("threats", "others", "address", F.explode(lengths).alias("length"))
    inside = inside.withColumn("prefix", F.expr("shiftright(address, 32 - length)"))
    first = F.expr("shiftleft(prefix, 32 - length)")
    dotted = F.concat_ws(".", *(F.shiftright(first, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)))
    return inside.join(ranges, ["length", "prefix"]).groupBy("length", "prefix", "own_events").agg(
        F.sum("threats").alias("threat_events"), F.sum("others").alias("other_events")
    ).select(F.concat(dotted, F.lit("/"), "length").alias("address_range"), "own_events", "threat_events", "other_events")
