"""Micro-batch execution of operators on streams, with exactly-once semantics across restarts."""
