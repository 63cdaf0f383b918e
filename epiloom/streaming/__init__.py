"""Structured Streaming jobs that incrementally update stored results.

Surveillance records can arrive months late and must still be counted, so a watermark could never evict
state. State is therefore stored in each result's own Parquet tables rather than on the executors. Each
micro-batch reads only the state it affects and commits its changes under its batch ID, so a batch
that Spark replays after a restart is a no-op.
"""
