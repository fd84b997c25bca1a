"""Structured Streaming jobs that incrementally update warehouse tables.

No job sets a watermark, so late events are never dropped and the final tables do not depend on
arrival order, batching or restarts. State is therefore unbounded and is stored in RocksDB.
"""
