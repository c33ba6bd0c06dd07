"""Operators that prepare documents as training data for language models:
filtering, deduplication, decontamination, mixing and sharding of a corpus.
Each works on a ``documents`` table (``doc_id``, ``text``, ``lang``,
``source``) and handles null and empty texts, repeated rows and empty tables
as its docstring says. Nothing else in the library imports this package.
"""
