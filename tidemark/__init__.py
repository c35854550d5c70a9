"""tidemark: incremental ingestion of paged JSON feeds into keyed current-state tables on Spark.

The package turns landed API pages into validated flat records, packs them into JSON messages,
streams messages into a staging table one micro-batch at a time, and merges the newest version of
every key into a main table.  Every operator is a ``DataFrame -> DataFrame`` function; I/O lives in
``sources`` and ``tables``; whole jobs live in ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
