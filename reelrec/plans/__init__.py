"""Whole jobs of the service; each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the stored tables as ``<name>.parquet``.
Durable intermediate results (split sides, fitted models, stores, state
versions) go below the session's checkpoint folder, keyed by the input folder
and a fingerprint of its files, so every job over the same inputs shares
them and a changed input never reuses stale results.
"""
