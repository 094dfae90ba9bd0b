"""Structured Streaming jobs.

No job uses a watermark, because plays can arrive weeks late and must still be counted. Unbounded state
is therefore stored in tables, and every write is idempotent, so a micro-batch that Spark replays after a
failure is counted exactly once.
"""
