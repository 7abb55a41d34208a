"""Readers for topics, stored tables and the text archive."""
