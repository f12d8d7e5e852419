"""Structured Streaming jobs for the feed and its incrementally updated tables."""
