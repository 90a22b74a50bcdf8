"""Reusable DataFrame operators: merges, constraints, graph and ordering jobs."""
