"""Readers and writers for raw feeds, data exchange formats, the landing folder and stored tables."""
