"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only the columns they specify.
"""
