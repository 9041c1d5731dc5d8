"""Jobs: landing, ingest and merge, delay models, quality tests, retail work and analytics."""
