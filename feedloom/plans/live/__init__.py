"""Queries that replay stored messages through the streaming jobs."""
