"""Structured Streaming jobs: collector, startups, daily-active table, orders and sale detail.

Every job checkpoints its progress, so a stop and restart resumes from the
stored offsets; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writes that are idempotent per batch.
"""
