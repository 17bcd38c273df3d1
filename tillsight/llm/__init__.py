"""Corpus preparation for language-model training: duplicates, leaks, quality, mixing, shards, archives."""
