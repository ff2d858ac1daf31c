"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and one job, a function
of (spark, folder with the source tables) that applies it to a whole table.
"""
