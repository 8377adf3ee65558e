"""Structured Streaming jobs: de-duplication within a delay and windowed counts."""
