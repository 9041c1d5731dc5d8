"""fleetlake: vehicle-position analytics on Spark.

The library turns hourly snapshots of a bus fleet's position feed into a
curated, partitioned position store and answers delay questions over it:

* ``sources``   -- readers and writers (Parquet tables, CSV, JSON, JDBC, the
  partitioned position store and its processed-file ledger).
* ``functions`` -- Column builders: strict feed-time parsing, numeric text
  parsing, landing keys and UTC clock helpers.
* ``operators`` -- reusable DataFrame -> DataFrame operators: de-duplication,
  per-series previous values, global window scans, joins and relational
  helpers.
* ``plans``     -- the jobs: landing, incremental ingest and merge, delay
  models, data-quality tests, retail table work and fleet analytics.
* ``streaming`` -- Structured Streaming versions of the ingest and of the
  running counts.

Every function takes the SparkSession and paths as arguments; nothing here
changes session settings.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
