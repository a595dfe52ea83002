"""Data sources and sinks: the weather archive, JSON Lines landing files and CSV snapshots."""
