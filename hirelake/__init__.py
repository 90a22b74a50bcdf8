"""hirelake: recruiting-data ELT on Apache Spark.

Loads dirty job, candidate, education, application and workflow-event
extracts into keyed raw tables, builds a small star schema on top of them,
computes hiring metrics and reports on data quality. Every step is a
DataFrame transformation made of built-in Spark expressions.
"""

__all__ = ["schemas", "session"]
