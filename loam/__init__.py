"""loam: batch and streaming data jobs written as Spark DataFrame transformations.

Sub-packages:

- ``functions``: Column -> Column expressions (parsing, text, numbers, JSON, crypto).
- ``operators``: DataFrame -> DataFrame building blocks (joins, windows, cleaning,
  validation, keyed changes, privacy, metrics and logs).
- ``sources``: table loading, file/JDBC sources and sinks.
- ``streaming``: Structured Streaming jobs sharing the batch transformations.
- ``plans``: the end-to-end jobs, each a function of (spark, dataset folder).
"""

__version__ = "0.1.0"
