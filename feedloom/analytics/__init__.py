"""Reports on user and device interactions with job posts."""
