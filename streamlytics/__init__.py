"""streamlytics: keyed event processing on Spark, in tables or in streams.

The library is a set of plain functions from DataFrame to DataFrame:

* ``functions``  column expressions (tokenising, strict number parsing, time helpers)
* ``sources``    text files, landing folders, JDBC tables and message-log records
* ``operators``  running aggregates, windows, lateness, ranking, layout, custom UDFs
* ``streaming``  Structured Streaming jobs: ingest, stateful running operators,
                 upserted totals, exactly-once sinks, live lateness handling
* ``plans``      the end-to-end jobs, each a function of (spark, table folder)
"""

__version__ = "0.1.0"
