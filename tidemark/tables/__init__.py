"""Catalog tables: the main table published as snapshots, the staging table partitioned by
micro-batch, and the cursor table."""
