"""Queries that parse raw messages and event files."""
