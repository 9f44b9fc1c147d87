"""Operators that prepare text for language-model training.

Nothing else in the library imports this subpackage.  Operators take DataFrames
and column names; the ``*_report`` functions apply them with production settings
to the tables of one folder.
"""
