"""Text preparation for training language models: tokenizing, packing,
near-duplicate detection, quality and language models, fingerprints, chat
formatting, quality rules, token counts and shard placement."""
