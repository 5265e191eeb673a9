"""Structured Streaming jobs over delivery files landing in a folder."""
