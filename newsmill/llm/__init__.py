"""Operators that prepare text for training language models.

Each module holds one operator as a Spark job plus the function that applies
it to the tables of a dataset folder.  Nothing outside this package uses it.
"""
