"""Structured Streaming jobs.

Each ``start_*`` function accepts any streaming DataFrame, such as a Kafka or file source, and
incrementally updates the mapping or another plain table. Batch writes are idempotent, so a job can
be stopped at any point and resumed from its checkpoint. State is kept in Spark's state store, which
should use the RocksDB provider on a cluster. No job uses a watermark, so late data is never
dropped.

Functions that take ``(spark, data_dir)`` replay stored tables through these jobs in micro-batches.
"""
