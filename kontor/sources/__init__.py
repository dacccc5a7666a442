"""Readers and writers for the legacy formats and the stored tables."""
