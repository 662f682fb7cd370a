"""Incremental ingestion of published open-data files into the raw layer of a lake.

The library finds CSV and ZIP links in saved listing pages, skips those a
download ledger already records, lands the downloaded bytes unchanged under
predictable object keys and keeps the ledger current. Every step is a Spark
DataFrame operator, so one job covers all pages, links and archives at once.

Layout:

* ``functions``  column expressions (HTML patterns, URL and key rules, time)
* ``operators``  DataFrame-to-DataFrame steps of the ingestion flow
* ``sources``    table readers, the ledger store and HTTP transports
* ``plans``      ready jobs that read the input tables and run a step
* ``streaming``  Structured Streaming versions of the stateful steps
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
