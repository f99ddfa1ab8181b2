"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` applies them to a folder of tables.  Nothing else in the library
imports this package.
"""
