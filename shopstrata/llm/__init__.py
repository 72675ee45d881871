"""LLM training data preparation: text extraction, filtering, deduplication, mixing and binary output.

The operators take and return DataFrames, and ``jobs`` applies them to the tables in a data directory. Nothing else in
the library depends on this subpackage.
"""
