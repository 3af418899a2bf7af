"""Operators that prepare text corpora and embeddings for language-model training.

Every operator takes DataFrames and returns a DataFrame; Spark partitions
and shuffles the rows, and numpy works on one bounded Arrow batch at a
time inside the tasks.
"""
