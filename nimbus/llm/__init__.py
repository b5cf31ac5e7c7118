"""Operators for preparing text, pages and embeddings as training data.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a data folder.
"""
