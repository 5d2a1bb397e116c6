"""Structured Streaming jobs that incrementally update warehouse tables.

Corrections can arrive weeks late and must still be applied, so no watermark could safely evict state.
State is therefore stored in keyed tables rather than executor memory. Each micro-batch is reduced and
merged idempotently, so it can be replayed after a failure. A batch looks up only the existing rows
for its own keys and writes only those that change.

Each ``start_*`` function returns the running query, which processes all available input and stops,
unless a ``trigger`` such as ``{"processingTime": "5 minutes"}`` is given.
"""
