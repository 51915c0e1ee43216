"""vaultline: a Data Vault warehouse for community membership logs, built on Spark.

The library stages CSV membership logs, loads hash-keyed hubs, links and an
event-history satellite, checks their integrity, lays them out as partitioned
and bucketed Parquet, and answers conversion and membership questions on the
vault.  Every step is a DataFrame job, so the same code runs on a laptop and on
a cluster.

Layout:

* ``functions``  column expressions (hash keys, audit stamps, calendar
  buckets, safe division, raw-field parsing)
* ``sources``    readers for the vault tables and for CSV objects in a bucket
* ``operators``  DataFrame -> DataFrame building blocks (vault joins,
  aggregates, ranking, integrity checks, membership replay, graphs, sketches)
* ``plans``      multi-step loads and reports composed from the operators,
  plus the storage layer that writes tables
* ``streaming``  Structured Streaming versions of staging and vault loads
* ``jobs``       ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
