"""Structured Streaming jobs over the orders change feed.

Every job reads change files as a stream and checkpoints its progress; output is
written per micro-batch with ``foreachBatch`` into folders keyed by the batch id and
published only when complete, so a batch re-run after a restart adds nothing twice.
"""
