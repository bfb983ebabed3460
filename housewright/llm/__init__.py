"""Preparing text corpora for language-model training: filters, de-duplication, formatting.

Operators take DataFrames and return DataFrames keyed by the input's id column;
they read only the columns named in their arguments, so other columns of the
input never clash with theirs.  ``jobs`` applies them to stored tables.
"""
