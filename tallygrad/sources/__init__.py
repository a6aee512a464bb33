"""Readers and writers for text formats and stored tables."""
