"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters.  ``queries`` applies them to the tables of a folder.
"""
