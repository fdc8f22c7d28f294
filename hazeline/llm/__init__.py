"""Corpus preparation for language model training: extraction, filtering, deduplication, packing.

Unless noted otherwise, operators take a DataFrame with ``doc_id`` (bigint) and ``text`` columns.
Most add columns, overwriting existing ones with the same name. Texts are always processed in full.
No other part of the library depends on this package.
"""
