"""flightlake: Spark jobs over an archive of live-flight snapshots.

A flight-tracking feed is fetched every few minutes. Each fetch lists every
flight visible at that moment, and it is landed as rows of the ``flights``
table stamped with the fetch instant (``snapshot_ts``). Reference listings of
airports, airlines, countries and aircraft types enrich those rows.

The package is organised by role:

* ``sources``    declared schemas, table readers, the hour-partitioned archive,
                 CSV export.
* ``functions``  column expressions: sentinel checks, UTC calendar keys,
                 coordinate parsing and great-circle distance.
* ``operators``  reusable DataFrame -> DataFrame steps: cleaning, country
                 resolution, size-checked dimension joins, ranking.
* ``plans``      the reports and analyses built from those steps.
* ``streaming``  Structured Streaming versions of the landing and live views.
* ``jobs``       one function per named job, taking ``(spark, tables_root)``.
"""

__all__ = ["jobs"]
