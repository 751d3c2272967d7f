"""Structured Streaming jobs that incrementally update stored tables.

Each ``build_*_writer`` takes streaming DataFrames from any source and returns a ``DataStreamWriter`` to start with a
trigger of your choice. The ``stream_*`` jobs read from stored tables, process all available data and stop; rerunning
with the same ``output`` resumes from the checkpoint. Arbitrarily late data is accepted, so there are no
watermarks and state grows with the data: use Spark's RocksDB state store on a cluster.
"""
