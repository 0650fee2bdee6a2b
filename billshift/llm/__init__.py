"""Operators that prepare text corpora for training language models.

Each module holds one operator over a documents table (``doc_id``, ``text``
and any further columns); ``jobs`` holds the ready-made jobs that apply them
to a folder of tables.  Nothing else in the library imports this package.
"""
