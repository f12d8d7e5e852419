"""Generic DataFrame operators that are independent of the feed and handle data skew."""
