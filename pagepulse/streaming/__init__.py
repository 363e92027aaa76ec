"""Structured Streaming jobs, their idempotent sinks and the readers of their result tables.

Every job writes through ``foreachBatch`` into tables partitioned by the
micro-batch id (``epoch``).  A micro-batch replayed after a failure
overwrites exactly its own partition, and progress records (consumed files,
offset ranges, commits) are written only after the results of their
micro-batch.  Readers combine the per-epoch partitions into the answer,
which makes results independent of how input was split into micro-batches.
"""
