"""orrery: analytics and machine-learning jobs on Spark DataFrames.

The package is organised by role:

- ``orrery.sources``: typed readers, cleaning and ingest of raw tables, writers.
- ``orrery.functions``: column expressions (hashing, vector arithmetic, text cleaning).
- ``orrery.operators``: reusable DataFrame operators (indexing, statistics, sampling,
  matrices, features, models, evaluation, co-purchase recommendation).
- ``orrery.plans``: end-to-end jobs, each a function of ``(spark, base_dir)`` that
  reads the raw tables under ``base_dir`` and returns a result DataFrame.
- ``orrery.streaming``: Structured Streaming jobs with checkpointed state.
"""

__all__ = ["session"]
