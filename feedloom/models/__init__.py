"""Recommenders, graph analytics and machine learning models built on interaction data."""
