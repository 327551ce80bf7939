"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables ``documents``, ``benchmark``, ``labels``, ``conversations`` and
``embeddings`` of a data folder.
"""
