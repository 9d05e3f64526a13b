"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` runs them over a folder of tables.
"""
