"""Column expressions shared by batch and streaming operators."""

from loglake.functions.devices import DESIGN_RULES, SHIPPED_RULES, classify_device
from loglake.functions.time import (
    date_of,
    hour_floor,
    hour_index,
    hour_instant_utc,
    ntz,
)

__all__ = [
    "DESIGN_RULES",
    "SHIPPED_RULES",
    "classify_device",
    "date_of",
    "hour_floor",
    "hour_index",
    "hour_instant_utc",
    "ntz",
]
