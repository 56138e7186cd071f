"""Text preparation for language-model training data: cleaning, deduplication, tokens, packing."""
