"""Writers: NDJSON folders and message topics."""
