"""Preparation of text, web pages and embeddings for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables. Nothing outside this subpackage imports it.
"""
