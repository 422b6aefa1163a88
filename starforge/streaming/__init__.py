"""Incremental loads: a checkpointed file stream of log files and month backfills."""
