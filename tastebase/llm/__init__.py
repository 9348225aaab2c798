"""Preparation of text for training language models.

Each module holds one operation on a table of documents (``doc_id``, ``text``
and further columns) or web pages; ``queries`` applies them to whole tables.
"""
