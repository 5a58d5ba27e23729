"""Structured Streaming: continuous ingest and the tables kept current from it."""
