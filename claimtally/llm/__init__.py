"""Prepare text for training language models: filter, deduplicate, decontaminate, count, format and mix it.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Operators that add columns preserve all rows and other columns, and overwrite existing columns of the same name.
"""
