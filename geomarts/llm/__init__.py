"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id and a text (or html, or vector)
column and returns a new DataFrame with its own columns only, so extra columns
of the input, whatever their names, never clash. A null text counts as empty.
"""
