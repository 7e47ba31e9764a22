"""Operators that prepare text for training language models: filtering, counting, deduplication, scoring and mixing."""
