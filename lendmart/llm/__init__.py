"""Preparation of text corpora for training language models.

One module per operator; ``queries`` applies each to the corpus tables of a
folder. Nothing else in the library depends on this package.
"""
