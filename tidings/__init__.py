"""tidings: change-feed enrichment and fan-out on Apache Spark.

The library turns three raw message-log feeds (post change events, subscription
events and a subscriber-profile changelog) into one delivery row per published
post version and subscriber who followed its category at that moment, routed to
an output partition. Every step is a DataFrame -> DataFrame function, so the same
operators serve batch replays, scheduled incremental runs and Structured
Streaming jobs.
"""

__all__ = ["session"]
