"""Streaming jobs that keep warehouse tables up to date.

Each takes a streaming DataFrame and returns a writer for :func:`~chatyard.streaming.runner.start`.
Deliveries may be duplicated, out of order or arbitrarily late, so no job uses a watermark.
History is stored in date-partitioned tables instead. Each micro-batch looks up its keys in the
affected partitions, appends new rows, and rewrites a partition only to remove rows from it.
Micro-batches are idempotent, which gives exactly-once results across restarts.
"""
