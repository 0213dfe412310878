"""Structured Streaming jobs built from the batch operators.

Sources are streaming DataFrames (a Kafka topic in production, a Parquet
folder in tests). Duplicated deliveries are dropped with a watermark on the
arrival time, so deduplication state stays bounded. Sinks are either Spark's
exactly-once file sinks or ``foreachBatch`` writers that put each micro-batch
under its batch id with overwrite, so a retried batch replaces its own output.
"""
