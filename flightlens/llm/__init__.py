"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and, where an operator needs them, ``lang`` and ``source``). ``queries`` applies
them to the tables of one folder.
"""
