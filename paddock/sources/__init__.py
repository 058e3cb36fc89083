"""Readers of the raw feeds and of the delivered tables, and table writers."""
