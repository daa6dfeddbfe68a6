"""Operators for preparing text corpora for language-model training.

Each module is one operator with its own general interface over DataFrames:
exact vector search, document fingerprints, sharding, licence scans, source mixing,
language identification, quality classification, sequence packing, near-duplicate
joins and URL filters. ``queries`` applies them to a folder of corpus tables.
"""
