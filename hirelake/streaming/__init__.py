"""Structured Streaming jobs over the workflow-event extract."""
