"""Operators that prepare text and vectors for training language models.

Every operator is a function from DataFrames to DataFrames; ``queries``
applies each of them to a folder of tables.  Nothing else in the library
imports this subpackage.
"""
