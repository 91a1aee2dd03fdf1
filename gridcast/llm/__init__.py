"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own general interface. ``jobs`` applies the operators to the
``documents`` table of an input folder with production settings.
"""
