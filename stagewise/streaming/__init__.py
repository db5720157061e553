"""Structured Streaming jobs: stores kept current from landed rows."""
