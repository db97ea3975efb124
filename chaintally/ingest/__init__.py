"""Log ingestion into the event table: decoding, validation, loading, timestamp backfill and repair."""
