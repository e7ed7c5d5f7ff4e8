"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and, where said, ``lang`` and ``source``). Columns that an operator
does not name are ignored, so extra columns never clash with its own.
"""
