"""Build and analyse a unified interaction feed from app logs and CDC records with Spark."""
