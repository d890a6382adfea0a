"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
standard tables. Nothing else in the library imports this subpackage.
"""
