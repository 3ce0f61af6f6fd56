"""cadence: score how automated social-media accounts look from the timing of their posts.

The library is a set of plain functions over Spark DataFrames:

- ``cadence.functions``  column helpers (timestamp parsing, account names)
- ``cadence.sources``    readers for the request, profile, post, like and follow tables
                          and for raw download-folder dumps
- ``cadence.operators``  the analysis steps (histograms, scores, extraction, graphs, ...)
- ``cadence.sinks``      keyed stores, the score report and per-account exports
- ``cadence.plans``      end-to-end jobs (daily analysis, backfill) and the job catalog
- ``cadence.streaming``  Structured Streaming versions of the incremental jobs

Times are read and bucketed in UTC; ``cadence.session.use_utc`` pins the session.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming", "session"]
