"""herdbook: import, validate and reconcile pedigree records on Apache Spark.

Nested JSON pedigree documents are flattened into animal rows, cleaned,
deduplicated, staged, appended to a master registry without duplicates, and
compared with that registry field by field. Every step is a DataFrame
transformation so Catalyst plans it and the work spreads over a cluster.
"""

__version__ = "0.1.0"
