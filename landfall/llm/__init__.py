"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with at least ``doc_id`` and ``text``. Neither column is constrained: ids
may be null or duplicated, and null text is treated as an empty string. The rest of the library does
not depend on this package.
"""
