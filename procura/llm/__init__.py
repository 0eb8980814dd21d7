"""Operators that prepare text corpora for training language models.

Each module holds one operator over tables of documents or web pages;
``jobs`` binds them to a folder of tables.  Nothing else in the library
imports this package.
"""
