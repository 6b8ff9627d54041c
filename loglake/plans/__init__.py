"""Table-level jobs: ingest, mart refresh, backfill, repair, upsert, tiering and export."""
