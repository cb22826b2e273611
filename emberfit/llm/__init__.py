"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Reports ignore all other
columns and filters pass them through, regardless of name. ``jobs`` applies each operator to a data directory.
"""
