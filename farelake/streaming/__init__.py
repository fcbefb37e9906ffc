"""Run Structured Streaming queries that write to tables with exactly-once semantics."""
