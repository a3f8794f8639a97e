"""Structured Streaming jobs: keep the notes table current from arriving file
reads, and answer search requests as they arrive, each exactly once across restarts."""
