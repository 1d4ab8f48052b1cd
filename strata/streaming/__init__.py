"""Structured Streaming jobs: running counts, exactly-once appends and upserts.

Streams read a message topic (Kafka, or Parquet files arriving in a folder)
or files dropped into a spool folder. Every query keeps its progress in a
checkpoint under the shared folder, and every sink is idempotent per
micro-batch, so a restart or a replayed batch neither loses nor repeats rows.
"""
