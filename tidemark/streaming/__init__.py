"""Structured Streaming jobs: change-data sync, change-feed audit and drift-tolerant profile ingest.

Each job reads a file source with a declared schema, handles every micro-batch
in ``foreachBatch`` and writes that batch's results under a folder named by
the batch id. A retried batch recomputes the same input from the previous
batch's stored state and replaces its own folder, so nothing is applied
twice; the checkpoint makes a restart resume after the last committed batch.
"""
