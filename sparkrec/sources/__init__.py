"""Table schemas and readers, rating ingest, feed parsing and file sinks."""
