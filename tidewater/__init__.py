"""tidewater: Spark-native batch and streaming jobs for order, payment, traffic-log and text data.

The package is organised by role:

* ``functions``  - column expressions shared by every job (trimming, splitting, shape checks,
  strict number parsing).
* ``sources``    - reading raw line tables into typed DataFrames, text codecs, SequenceFile,
  ORC, Parquet and JDBC sources and sinks.
* ``operators``  - reusable DataFrame -> DataFrame transforms: latest-version merges, arrival
  sequences, joins, top-k, connected components, sketches.
* ``plans``      - the jobs themselves, each a function of ``(spark, data_dir)`` that reads the
  input tables under ``data_dir`` and returns its result DataFrame.
* ``streaming``  - Structured Streaming versions of the ingest and aggregation jobs.
"""

__version__ = "0.1.0"
