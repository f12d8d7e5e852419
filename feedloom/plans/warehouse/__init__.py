"""Queries that build and update warehouse tables."""
