"""Preparation of language-model training data: search, filtering, deduplication and mixing.

Each module is one operator with a general DataFrame interface, followed by a query that
applies it to the tables of a folder. Nothing outside this package imports it.
"""
