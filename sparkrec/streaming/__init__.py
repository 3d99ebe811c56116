"""Structured Streaming jobs.

Each job reads a stream (any source: files landing in a folder, a message bus), does
its work with built-in stateful operators where they fit - streaming aggregations for
"current value per key", event-time windows with a watermark for daily counts - and
writes through ``foreachBatch`` into a merge-on-read table: every micro-batch's
changed rows go to their own ``batch_id=N`` partition, overwritten if the batch is
replayed after a failure, and readers take the latest row per key.  With the
checkpoint this gives exactly-once results across restarts and any batch boundaries.
"""
