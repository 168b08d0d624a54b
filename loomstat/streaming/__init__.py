"""Structured Streaming jobs: per-batch, running and windowed counts over replayable sources."""
