"""changelane: change data capture and quality-checked table jobs on Apache Spark.

The library derives row-level change feeds from tables, exports them incrementally against a
bookmark, ingests them as streams, and applies out-of-order inserts, updates and deletes to
current-state (SCD type 1) and history (SCD type 2) tables, with named data-quality rules and
ranked summaries along the way. Everything is expressed with the DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
