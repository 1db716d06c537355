"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents (or web pages);
``queries`` applies each of them to whole stored tables.
"""
