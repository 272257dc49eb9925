"""Operators that turn a text corpus into training data for language models.

See ``README.md`` in this directory for an overview. Nothing else in ``batchload`` depends on them.
"""
