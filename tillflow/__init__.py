"""tillflow: point-of-sale order events as Spark DataFrame jobs.

The package turns a restaurant's order-event log (landed stream captures and a
raw event table) into order, order-line, payment and feedback tables with a
change log, and computes sales, menu, satisfaction, data-quality and ingestion
health reports over them.  Everything is expressed with the DataFrame API so
Catalyst plans it and the work partitions across a cluster.

Sub-packages:

* ``functions``  column expressions (UTC buckets, value parsing, JSON images)
* ``sources``    table scans, stream-capture decoding and frame export
* ``operators``  DataFrame-to-DataFrame reports, checks and rules
* ``plans``      multi-step jobs: ingest, rebuild, maintenance, SQL views
* ``streaming``  Structured Streaming versions of the ingest and reports
"""

__version__ = "0.1.0"
