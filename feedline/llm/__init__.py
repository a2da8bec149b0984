"""Preparation of language-model training data from a table of documents.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to the tables ``documents``, ``pages``, ``labels``
and ``benchmark`` of a folder.
"""
