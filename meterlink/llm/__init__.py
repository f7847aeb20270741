"""Preparation of language-model training text with Spark.

Each module is one operator over a table of documents (``doc_id``, ``text``
and any other columns).  :mod:`meterlink.llm.jobs` applies them to a folder of
tables.
"""
