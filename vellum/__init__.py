"""vellum: table, text, graph and model analytics as Spark DataFrame jobs.

The package is organised by what a module offers:

* ``sources``   -- declared-schema scans, delimited and binary codecs, tables.
* ``functions`` -- Column-level helpers (scaling, flags, tokenising, hashing).
* ``operators`` -- DataFrame-to-DataFrame building blocks (relational, text
  search, graph, machine learning, iteration).
* ``plans``     -- the jobs a data team runs: each takes a SparkSession and
  the folder holding the input tables and returns a DataFrame.
* ``streaming`` -- Structured Streaming ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
