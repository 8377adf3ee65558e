"""Reusable DataFrame transformations: latest rows, histories, as-of joins, diffs,
rollups, data-quality rules, partition-replacing writes and incremental loads."""
