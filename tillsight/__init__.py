"""tillsight: sales analytics for a chain of stores, written as Spark jobs.

The package ingests till transactions from databases and files, keeps numbered
snapshots of them, replicates tables by full refresh or incremental load,
generates synthetic transactions in batch or as a stream, and computes revenue,
product, franchise, customer, payment and time-of-day figures.

Layout:

- ``schemas``: declared table schemas and money types.
- ``functions``: Column helpers (exact money rounding, time labels, hash draws, bins).
- ``operators``: DataFrame-to-DataFrame analytics and the generator.
- ``sources``: reading and writing files, catalog tables and JDBC databases.
- ``plans``: multi-step jobs (snapshot store, replication, reports) and folder jobs.
- ``streaming``: the live transaction feed, running aggregates, file loading.
"""

__version__ = "0.1.0"
