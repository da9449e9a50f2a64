"""Structured Streaming jobs over landed price batches."""
