"""Structured Streaming loads: change events and export files as they land.

Every query reads files with a checkpointed file source, so a restart resumes
after the last committed micro-batch.  Sinks are exactly-once either natively
(the Parquet file sink) or by writing each micro-batch to its own
``batch_id=<n>`` folder with overwrite, so a replayed batch replaces its own
output instead of adding to it.
"""
