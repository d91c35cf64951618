"""Operators for preparing text corpora and embeddings at training scale.

Each module holds one operator with its own interface; :mod:`tillwise.llm.queries`
applies them to the stored ``documents``, ``labels`` and ``embeddings`` tables.
"""
