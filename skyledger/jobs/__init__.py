"""Batch jobs that write to a warehouse. Each is idempotent, so a rerun never double-counts."""
