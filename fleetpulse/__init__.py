"""fleetpulse: bus-fleet analytics on Apache Spark.

The package turns captured replies of a city transit service (vehicle
positions polled every ten minutes and a daily line search) into typed
bronze, silver and gold tables, and reports on the network.

Layout:

* ``functions``  -- column expressions (time decoding, labels, signs)
* ``sources``    -- typed readers for captured replies and stored tables
* ``operators``  -- DataFrame transforms: bronze, silver, gold, reports,
  data-quality profiles and the terminal network
* ``sinks``      -- table writers: appends, zone refreshes, overwrites,
  compaction, CSV exports, keyed upserts and JDBC loads
* ``plans``      -- runnable jobs over a folder of tables
* ``streaming``  -- Structured Streaming versions of the ingest jobs
* ``cli``        -- ``python -m fleetpulse`` to list and run the plans

Transforms never collect data to the driver, so the same code serves
batch and streaming and scales with the cluster.
"""

__version__ = "0.1.0"
