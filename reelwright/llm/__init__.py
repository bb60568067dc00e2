"""Operators that turn a corpus of documents into training data for a language model.

Operators take a DataFrame with the columns `doc_id` (bigint) and `text`. Each reads only the columns
listed in its docstring, so extra columns never cause name conflicts. Null texts are treated as
empty, and texts are never truncated. Nothing else in the library depends on this package.
"""
