"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a thin query
over a folder of tables that returns the operator's result as plain columns.
"""
