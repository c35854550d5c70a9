"""Structured Streaming jobs: topic to staging, and topic straight into main."""
