"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Ready-made jobs that run on a
data directory are in ``tallycast.llm.jobs``. Nothing else in the library depends on this package.
"""
