"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` binds them, with production
parameters, to a folder of source tables. Nothing else in the library imports this package.
"""
