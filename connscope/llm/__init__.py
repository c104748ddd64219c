"""Preparation of text corpora for training language models.

One module per operator; each works on a ``documents``-like table (``doc_id``, ``text``,
``lang``, ``source``) and returns a DataFrame. Nothing outside this package imports it.
"""
