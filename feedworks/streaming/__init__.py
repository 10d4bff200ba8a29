"""Structured Streaming forms of ingestion and monitoring.

Sources are folders of immutable Parquet segments: every landed segment is complete when it
appears (one drop file, one log segment, one batch of probe readings).  Sinks write each
micro-batch to its own ``batch=<epoch>`` partition with overwrite, so a micro-batch replayed
after a failure replaces its own output and a restart from the checkpoint neither loses nor
repeats rows.
"""
