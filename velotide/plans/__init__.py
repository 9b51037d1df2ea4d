"""One function per named job or report, each taking ``(spark, base_dir)``.

- ``trips``: archive validation, trip records and trips, station codes, months.
- ``demand``: hourly station demand and the usage aggregates.
- ``features``: forecasting and snapshot features, as-of lookups, metrics.
- ``reports``: latest outputs, station cards, priority list, map rows.
- ``ingest``: feed parsing and verdicts, station and snapshot merges, ledger,
  constraint checks, readiness, the backfill's new trips.
- ``models``: isolation forest, clustering, forecaster, daily jobs.
- ``streams``: the Structured Streaming jobs over landed polls.
- ``jobs``: runners that persist results to a warehouse folder.
"""
