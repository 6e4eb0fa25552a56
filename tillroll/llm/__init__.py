"""Preparation of text corpora for training language models: quality, duplicates,
benchmark leaks, secrets, personal data, tokens, archives and shards."""
