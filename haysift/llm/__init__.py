"""Operators that turn a web crawl into training data for language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns are ignored
regardless of their names, and operators that filter or rewrite documents pass them through unchanged. ``queries``
provides a ready-made job for each operator. Nothing else in the library depends on this package.
"""
