"""Preparation of text corpora for language-model training: cleaning, deduplication, mixing, sharding, tokens.

Every operator takes a DataFrame of documents (an id and a text column, further
columns are allowed) and returns a DataFrame.  Nothing outside this package
imports it.
"""
