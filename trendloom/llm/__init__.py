"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames.
``reports`` applies the operators to the stored tables of one folder.
"""
