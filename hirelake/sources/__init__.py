"""Readers for source extracts and the versioned table store."""
