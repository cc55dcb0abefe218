"""Structured Streaming jobs: the cleaning and star-schema rules applied as lines arrive."""
