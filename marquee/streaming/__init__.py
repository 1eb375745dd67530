"""Structured Streaming jobs over the rating log read as an append-only stream."""
