"""civicflow: city telemetry and scan-image analytics as Spark DataFrame jobs.

The package turns raw transport messages (JSON air readings, protocol-buffer and
JSON bus readings, station positions, topic-framed lines and keyed samples) into
alerts, arrival estimates, passenger statistics and maintenance scores, and it
compresses, reconstructs and multiplies image and matrix collections with
truncated singular value decompositions.

Layout:

- ``functions``: column expressions shared by batch and streaming jobs.
- ``sources``: readers and decoders (tables, JSON, protocol buffers, framed
  lines, PNG files, topic streams).
- ``operators``: ``DataFrame -> DataFrame`` transforms.
- ``sinks``: writers (CSV, JSON lines, partitioned tables, keyed stores).
- ``streaming``: Structured Streaming jobs built from the same operators.
- ``plans``: named jobs of the form ``job(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
