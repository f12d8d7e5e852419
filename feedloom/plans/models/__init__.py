"""Recommendation, clustering and prediction queries."""
