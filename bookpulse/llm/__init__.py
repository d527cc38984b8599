"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (or pages), and
``jobs`` applies them to the tables of a deployment folder.
"""
