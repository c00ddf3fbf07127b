"""Operators that prepare text corpora for training language models: filtering, deduplication and formatting.

Nothing else in the library depends on this subpackage.
"""
