"""Structured Streaming jobs: incremental loads and live refresh.

Every stream uses ``foreachBatch`` on a file source: the source's
checkpoint records which files were taken, and each batch reuses the
batch operators on the records it brought.  A batch is idempotent, so a
batch replayed after a failure leaves the same result.
"""
