"""velotide: Spark jobs and reports for a docked bike-share network.

The library turns landed station feeds and monthly trip archives into validated,
idempotently merged tables, derives hourly station demand and time-series
features, fits the demand, anomaly and station-archetype models, and produces
the operational reports built on them.

Layout:

- ``sources``: readers for stored tables, landed JSON feed documents and trip
  archives.
- ``functions``: column expressions shared by the operators (calendar fields,
  version stamps, safe arithmetic).
- ``operators``: DataFrame-in, DataFrame-out building blocks (merges, demand
  aggregates, window features, as-of lookups, data-quality checks, reports).
- ``models``: the forecast forest, the isolation forest and k-means clustering.
- ``plans``: one function per named job or report, taking ``(spark, base_dir)``
  and reading the stored tables found under ``base_dir``.
- ``streaming``: Structured Streaming jobs over landed polls.
"""

__all__ = ["session"]
