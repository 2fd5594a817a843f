"""Operators that prepare large text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with its
parameters as arguments, and beside it a job that reads the tables of a folder.
The package is sent to the workers with the first task that runs Python.
"""
