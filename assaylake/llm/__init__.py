"""Corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding.

The operators take DataFrames with `doc_id` and `text`. Columns that an operator does not use are ignored
regardless of name, and filters pass them through unchanged. Empty input produces empty output.
"""
