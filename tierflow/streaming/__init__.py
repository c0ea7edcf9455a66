"""Continuous ingestion with Structured Streaming.

Both streams use ``foreachBatch`` sinks whose writes are keyed by the
micro-batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it; progress lives in the stream checkpoint.
"""
