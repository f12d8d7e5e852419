"""Health reports for topics, their consumers and app event logging."""
