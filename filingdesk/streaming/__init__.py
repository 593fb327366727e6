"""Structured Streaming jobs: continuous loading, staging upserts and running counters.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts where it left
off.  Sinks are either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` whose write is idempotent per batch.
"""
