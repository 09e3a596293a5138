"""Prepare text corpora for language model training.

Nothing else in Greenlane imports this package, so it can be left out of an installation.
"""
