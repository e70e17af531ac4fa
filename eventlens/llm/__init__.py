"""Corpus preparation for language models: deduplication, filtering, mixing, tokenizing, sharding."""
