"""Table operators: top-1 per key, change history, keyed upserts and merges, data tests."""
