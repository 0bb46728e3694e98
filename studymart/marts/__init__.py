"""The star schema: fully rebuilt dimensions, upserted link facts and append-only snapshots."""
