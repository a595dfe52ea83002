"""Read-only analyses of the fact table, the landing zone and the logs."""
