"""farebox: a Spark-native transit lakehouse.

Loads a GTFS schedule feed and yearly bus-delay logs through raw (bronze),
typed (silver) and result (gold) layers, reconciles route identifiers between
the two sources, and answers schedule and reliability questions as DataFrame
jobs.

Subpackages:

* ``functions`` - column expressions: trimming, strict casts, exact rounding.
* ``sources``   - readers for the raw tables, catalog documents and landed
  files (CSV, workbook, ZIP archive), checksums and the landing manifest.
* ``operators`` - DataFrame -> DataFrame transforms: header binding, lineage,
  cleaning, schedule and delay aggregates, data-quality reports.
* ``plans``     - layer jobs that write tables: ingest, bronze, silver, gold,
  full and local refreshes.
* ``streaming`` - Structured Streaming jobs over arriving delay lines.
"""

__version__ = "0.1.0"
