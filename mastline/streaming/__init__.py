"""Streaming jobs that incrementally update stored tables.

Records can arrive weeks late and must still be counted, so no watermark could bound Spark's streaming
state. The queries are therefore stateless. Each micro-batch is aggregated and merged into the
affected slices of a stored table under its batch ID, which makes replays idempotent.
"""
