"""Contact-enrichment job warehouse on Spark.

Paginated feed pages are landed, parsed and validated into a raw bronze table, promoted into a
curated gold table, and summarised into KPIs, distributions, rankings, listings and audits. Every
step is a function from DataFrames to DataFrames; only the modules in ``plans`` and ``streaming``
read or write storage.
"""

__all__ = ["schemas"]
