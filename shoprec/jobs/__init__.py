"""One function per named query: each takes ``(spark, data_dir)`` and returns a DataFrame.

* :mod:`shoprec.jobs.events`  -- ratings, projections, reports and checks over ``shop_events``
* :mod:`shoprec.jobs.ids`     -- id minima, shifting, narrowing, dense numbering and id maps
* :mod:`shoprec.jobs.history` -- splits, summaries, audits and evaluation aids over ``rating_history``
* :mod:`shoprec.jobs.models`  -- ALS fit, scoring, error, tuning, storage, recommendations, daily models
* :mod:`shoprec.jobs.storage` -- manifests, storage listings, sinks, monthly and training runs
* :mod:`shoprec.jobs.streams` -- Structured Streaming jobs over the event log

Modules also hold the answer SQL (DuckDB, tables as views) for jobs whose result is fixed.
"""
