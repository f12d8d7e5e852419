"""Queries that monitor topic, consumer and feed health."""
