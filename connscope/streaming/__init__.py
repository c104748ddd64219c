"""Structured Streaming jobs over landed raw lines: exactly-once ingestion, scoring with
a fixed batch fit, and running attack counts. Progress lives in checkpoint folders, so
a stopped job resumes where it left off."""
