"""Preparation of text corpora for training language models: scoring,
cleaning, de-duplicating and tokenizing documents and web pages.

Every operator takes a DataFrame with a text column. Nothing else in the
library depends on this package.
"""
