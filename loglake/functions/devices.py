"""Device-family rules: the first matching name prefix gives the family."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix rules of the hourly job as shipped, and their fallback label.
SHIPPED_RULES = (("firewall-", "firewall"), ("switch-", "switch"), ("server-", "server"))
SHIPPED_FALLBACK = "other"

# Prefix rules of the design documents, which fit the devices' real names.
DESIGN_RULES = (("fw-", "firewall"), ("sw-", "switch"), ("server-", "server"))
DESIGN_FALLBACK = "unknown"

# Event types of the device profile, by family.
FAMILY_EVENT_TYPES = {
    "firewall": ("ALLOW", "DENY", "DROP", "PORT_SCAN", "DDOS_DETECTED"),
    "switch": ("PORT_UP", "PORT_DOWN", "VLAN_CHANGED", "MAC_LEARNED"),
    "server": ("LOGIN_SUCCESS", "LOGIN_FAIL", "PROCESS_START", "PROCESS_STOP"),
}
KNOWN_EVENT_TYPES = tuple(t for types in FAMILY_EVENT_TYPES.values() for t in types)

# Event types the threat mart keeps; DENY is not one of them.
THREAT_TYPES = ("DROP", "PORT_SCAN", "DDOS_DETECTED", "LOGIN_FAIL")

# Event types counted as device faults.
FAULT_TYPES = ("PORT_DOWN", "PROCESS_STOP")


def rules_for(name: str) -> tuple[tuple[tuple[str, str], ...], str]:
    if name == "shipped":
        return SHIPPED_RULES, SHIPPED_FALLBACK
    if name == "design":
        return DESIGN_RULES, DESIGN_FALLBACK
    raise ValueError(f"unknown rule set {name!r}; use 'shipped' or 'design'")


def classify_device(name: Column | str, rules: str = "shipped") -> Column:
    """Family of a device name: first matching prefix of the lower-cased name.

    A NULL name takes the fallback label.
    """
    prefixes, fallback = rules_for(rules)
    c = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = None
    for prefix, label in prefixes:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))
