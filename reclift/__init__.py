"""reclift: recommendation analytics on Spark DataFrames.

The package is organised by role:

* ``sources``   - declared schemas, readers and writers for the rating tables.
* ``functions`` - Column-level helpers (validation rules, text decoding, vector maths).
* ``operators`` - DataFrame -> DataFrame building blocks (splits, metrics, search, ...).
* ``plans``     - complete jobs over a data folder, one function per report.
* ``streaming`` - Structured Streaming versions of the ingest and counting jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
