"""tarmac: airport traffic beside the weather, as Spark jobs.

Four feeds (hourly weather, daily weather, departures, arrivals) move from
landed API payloads to raw ("bronze") tables, are cleaned and deduplicated
incrementally into "silver", upserted into "gold" tables with change-aware
audit stamps, and published as hourly and daily traffic-and-weather views.

Subpackages:

* ``functions`` - column expressions (time axes, durations, exact rounding).
* ``sources``   - declared-schema readers, payload parsing, catalog and sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, dedup,
  upsert, interval join, graph and sketch operators).
* ``plans``     - the jobs built from them (ingest, silver, gold, reports,
  quality checks and analytics).
* ``streaming`` - the same jobs driven by Structured Streaming.
"""

__version__ = "0.1.0"
