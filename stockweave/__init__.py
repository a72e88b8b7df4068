"""Stock screening and market-data processing on Apache Spark.

The package keeps a current quote snapshot (``stocks``) in step with landed vendor
responses, daily bars and ticker listings, and reports on it: screens, top movers,
freshness, watchlists and calendar gates. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions; jobs in :mod:`stockweave.plans` read the
tables from a folder and wire the operators together.
"""

__version__ = "0.1.0"
