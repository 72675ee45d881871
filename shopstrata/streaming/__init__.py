"""Streaming jobs that update tables incrementally as files arrive.

Late rows are always accepted and duplicates can arrive at any time, so no watermark can be used to evict state.
State that grows with the full history is therefore kept in Parquet tables rather than in the executors' state
stores: it is compressed, read only for the periods that a batch affects, and survives executor loss. This also lets
a batch deduplicate before the shuffle, whereas a streaming ``dropDuplicates`` would send all duplicates to one task.

Each batch updates the state and the result in a single idempotent commit. A restart, even without the stream's
checkpoint, can neither lose nor duplicate rows.

Each job keeps its tables in a :class:`~shopstrata.incremental.store.TableStore` named after it under ``output_dir``.
It processes the available files and returns the result. Given an ``interval`` like ``"5 minutes"``, it keeps running.
"""
