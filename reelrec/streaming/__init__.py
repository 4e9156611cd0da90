"""The service's jobs as Structured Streaming queries.

Every query checkpoints its progress and writes each micro-batch with
``foreachBatch`` into a ``batch_id=<n>`` folder in overwrite mode, followed
by a per-batch completion marker.  A replayed batch (same id, same rows)
therefore replaces its own output instead of adding to it, and readers only
take batches whose marker exists: rows arrive exactly once across stops,
restarts and replays.
"""
