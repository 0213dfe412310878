"""Preparation of training text: scoring, deduplication, tokenising and packing.

Each module holds one operator over a table of documents (``doc_id``, ``text``);
``jobs`` applies them to a data folder with production settings. Operators
ignore input columns they do not name, so extra columns never clash with theirs.
"""
