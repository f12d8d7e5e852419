"""Queries that run the feed pipeline in batch and streaming modes."""
