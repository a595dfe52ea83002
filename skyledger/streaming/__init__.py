"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a ``StreamJob``. Call ``drain`` to process the available data and
stop, or ``start`` to run continuously.

No job uses a watermark, because backfills and corrections must be processed however late they arrive.
"""
