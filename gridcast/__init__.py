"""gridcast: hourly electricity load forecasting and zone weather on Spark.

The package is a set of DataFrame-to-DataFrame functions with reads and writes
at the edges:

* ``gridcast.functions``  column expressions (tolerant parsing, geography)
* ``gridcast.sources``    readers and writers for load files, zone coordinates,
                          weather exports, the profile model and the sinks
* ``gridcast.operators``  cleaning, deduplication, profile training, forecast
                          lookups, site matching and period routing
* ``gridcast.plans``      the end-to-end jobs (train, predict, weather backfill,
                          monthly refresh, period split) over stored tables
* ``gridcast.streaming``  incremental versions of training, zone weather and
                          the period split on Structured Streaming
"""

__version__ = "0.1.0"
