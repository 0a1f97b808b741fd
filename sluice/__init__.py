"""sluice: clean semi-structured ad-event logs with Spark.

The library flattens JSON log lines, conforms each record to a declared
schema for its event type (the fixed cleaner) or learns an append-only schema
per type from the data (the evolving cleaner), quarantines what does not fit,
reports schema changes and delivers the results to Kafka and to text files
partitioned by type and landing window.  Every step is a DataFrame
transformation built from Spark's own functions, so the same code runs on a
table in batch and inside a Structured Streaming ``foreachBatch``.
"""

__all__ = ["defaults"]
