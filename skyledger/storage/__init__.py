"""Parquet warehouse tables and shared scratch space for intermediate results."""
