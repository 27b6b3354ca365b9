"""Preparation of text corpora for language models: cleaning, deduplication, mixing, tokens, shards.

Each module holds one operator on DataFrames. ``queries`` applies them to
the tables of a folder. Nothing else in the library imports this package.
"""
