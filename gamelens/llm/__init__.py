"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and a thin
query that applies it to a whole table of a data folder.
"""
