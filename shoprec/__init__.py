"""shoprec: turn shop event logs into product recommendation models on Spark.

The package is a set of plain DataFrame-to-DataFrame functions:

* ``sources``   -- readers and writers for delimited logs, manifests and storage listings
* ``functions`` -- column expressions (exact event-type tests, UTC days, split buckets, id narrowing)
* ``operators`` -- ratings from views, id shifting and numbering, summaries, splits, ALS models
* ``plans``     -- multi-step batch jobs (monthly preprocessing, training, daily backfill)
* ``streaming`` -- Structured Streaming jobs (landing, running counts, per-day retraining)
* ``jobs``      -- one function per named query, taking ``(spark, data_dir)``

Everything stays inside Spark: only control data (file names, days, trial metrics)
ever reaches the Python driver.
"""

__version__ = "0.1.0"
