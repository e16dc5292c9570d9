"""Corpus preparation for language model training: scoring, filtering, deduplication and packing.

Operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, each input row is a
separate document even if its id is null or duplicated, null text is treated as empty, other columns
have no effect regardless of their names, and empty input produces empty output.
"""
