"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ...) or
conversations, and the query that applies it to the tables of a folder.
"""
