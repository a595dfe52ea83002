"""A quality-gated, idempotent warehouse for daily weather observations, built on PySpark."""
