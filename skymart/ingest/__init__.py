"""Jobs that ingest raw files into typed, up-to-date tables."""
