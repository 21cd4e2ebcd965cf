"""sellstar: weekly B2B sell-out feeds into a star schema, on Spark.

Distributors deliver two line-level feeds (monitors; phones, tablets and
notebooks) whose fields arrive as loosely formatted text.  This package reads
them, cleans and filters them, builds the date, sale-type, product, reseller
and distributor dimensions with stable surrogate keys, merges the sell-out
fact by business key into a stored star, checks integrity and writes backups.
Every step is a DataFrame job, so it runs unchanged from a laptop to a cluster.

Layout:

- ``sellstar.schemas``: column contracts, widths and business rules.
- ``sellstar.functions``: column expressions for typing and cleaning values.
- ``sellstar.operators``: order-aware building blocks (first/last row per key,
  numbering by first appearance, key lookups).
- ``sellstar.sources``: feed readers, the versioned star store, exports.
- ``sellstar.plans``: the batch model, the load, integrity checks and reports.
- ``sellstar.streaming``: the same load and the weekly report as streams.
- ``sellstar.jobs``: one function per named job, reading tables from a folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
