"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames; the
``reports`` module applies them to the stored ``documents``, ``embeddings`` and
``conversations`` tables.
"""
