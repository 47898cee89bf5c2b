"""Structured Streaming jobs: incremental rating statistics, class term
counts, review scoring, feed ingestion and the users upsert.

Every job reads a file source with a checkpoint, so offsets and aggregation
state survive a restart, and writes through ``BatchTable``: each micro-batch
lands in its own ``batch=<id>`` folder, which a replay of that batch after a
failure overwrites. Together this gives exactly-once results.
"""
