"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. `jobs` runs each operator on a directory of Parquet tables.
"""
