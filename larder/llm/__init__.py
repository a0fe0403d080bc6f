"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents, and beside it the
query that applies the operator to the whole ``documents`` table.
"""
