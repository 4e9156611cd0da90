"""reelrec: ratings analytics and collaborative-filtering recommendations on Spark.

The package is a set of plain functions over DataFrames:

* ``reelrec.sources``   - typed readers for the catalogue, ratings and submissions,
  parsers for uploaded files, web forms and JSON posts, and JSON renderers.
* ``reelrec.functions`` - Column expressions shared by the jobs (reference parsing,
  trainability, seeded hashing).
* ``reelrec.operators`` - DataFrame-in, DataFrame-out building blocks: catalogue
  counts, user-id assignment, splitting, ALS training, scoring, top-k, sketches.
* ``reelrec.plans``     - whole jobs of the service, each ``job(spark, data_dir)``.
* ``reelrec.streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
