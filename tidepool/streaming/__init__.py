"""Incremental jobs on Structured Streaming.

Each job reads a folder of Parquet files as a stream and keeps its output
tables current in ``foreachBatch``: state is merged latest-wins (or stored
per batch id), so replaying a batch after a restart changes nothing, and
outputs are rewritten only in the partitions a batch touches.
"""
