"""Checkpointed streaming queries over the landing zone.

Responses and readings can arrive months late and must still be processed, so no query sets a
watermark. State is kept in date-partitioned warehouse tables, and each micro-batch reads only the
partitions it touches; a state store would have to hold the entire history.
"""
