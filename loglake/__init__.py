"""loglake: Spark jobs for network-device logs.

Raw device lines and JSON records are parsed into a typed event table, refused
payloads are kept as dead letters for replay, and hourly marts (device
activity, threat candidates, device-family trend, top talkers) are kept
current by batch refreshes, backfills and Structured Streaming.  Reports,
alerts and data-quality checks build on those tables.  Every operator is a
DataFrame -> DataFrame function; I/O sits at the edges.
"""

__version__ = "0.1.0"
