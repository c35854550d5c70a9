"""DataFrame -> DataFrame operators for items, messages, keyed deduplication and merges."""
