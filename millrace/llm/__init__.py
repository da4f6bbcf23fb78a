"""Preparation of text corpora for training language models, as Spark jobs.

One module holds one operator; ``jobs`` applies each of them to the tables of a data
folder. Nothing outside this package depends on it.
"""
