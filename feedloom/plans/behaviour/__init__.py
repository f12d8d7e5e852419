"""User and device behaviour queries."""
