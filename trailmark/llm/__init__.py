"""Preparation of text corpora for training language models.

Each module holds one operator that takes a DataFrame of documents (an id and
a text column) and returns a DataFrame.  Nothing else in the library imports
this subpackage.
"""
