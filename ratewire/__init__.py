"""ratewire: Spark jobs that turn archived HTML rate bulletins into period-stamped tables.

Publishers put monthly interest-rate bulletins online as HTML; crawlers land every fetch
as a snapshot.  The jobs in this package parse those snapshots into key/value records,
build the segment-rate and other-rate tables, gate each publisher's load on the newest
stored period, profile tables into storage types, and audit ingest runs and their logs.

Layout:

* ``functions``  -- column expressions (text cleaning, locale numbers, periods, rounding)
* ``sources``    -- declared table schemas, the snapshot decoder and the HTML cell scanner
* ``operators``  -- DataFrame -> DataFrame steps (extraction, rates, gates, profiles, audits)
* ``plans``      -- whole jobs that read tables and write targets (ingest, rebuild, loads)
* ``streaming``  -- Structured Streaming forms of the ingest and the monitors
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
