"""Operators that prepare a training corpus: archives, deduplication, filters, mixing, chat text.

Each module holds one operator over DataFrames and says what it does with
nulls, empty and repeated rows.  ``queries`` applies them to the tables of a
data folder.  Nothing outside this subpackage imports it.
"""
