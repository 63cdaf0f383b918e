"""Incrementally maintained tables that recompute only the rows affected by each batch.

Each class owns a :class:`~epiloom.sources.store.Store`, so batches are applied atomically.
Scheduled jobs and streaming queries share these classes.
"""
