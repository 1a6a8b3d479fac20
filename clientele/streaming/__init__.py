"""Structured Streaming jobs: de-duplicated purchase ingest with derived tables,
customer upserts as change files land, and run-log alerting.

Every micro-batch handler is idempotent by batch id, so a restart from the
checkpoint neither loses nor repeats rows.
"""
