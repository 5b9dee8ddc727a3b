"""Data ingestion: snapshots, the lab CSV feed, validation and incremental refresh."""
