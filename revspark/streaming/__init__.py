"""Incremental ingestion, keyed merges and streaming reports.

Streams are Structured Streaming queries over landed files; each micro-batch
is added to a keyed Parquet table by ``merge.merge_best``. Readers take the
best row per key under a total order, which is independent of batch boundaries: a batch replayed after a stop or a lost executor changes
nothing, and any split of the input into batches gives the same table.
"""
