"""Structured Streaming jobs for the continuous parts of the service.

Each job reads a table folder as a file stream and writes every micro-batch
with ``foreachBatch`` into its own ``batch_id=<n>`` partition, overwriting
only that partition. A replayed batch therefore rewrites the same rows, and
the checkpoint records which batches are done: restarts neither lose nor
repeat work. The writes per batch are proportional to the batch, never to
the whole ledger; readers fold the batch partitions together.
"""
