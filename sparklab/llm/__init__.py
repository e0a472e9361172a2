"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its own general interface and, below it, the
ready-made query that applies it to the tables of a dataset folder. Nothing else
in the library imports this subpackage.
"""
