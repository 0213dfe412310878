"""Named jobs: ``job(spark, data_dir) -> DataFrame`` over the telemetry tables.

``data_dir`` is a folder holding one ``<table>.parquet`` per table. Jobs that
write side outputs (rejects, logs, stores) put them in a fresh folder under the
session's checkpoint root.
"""
