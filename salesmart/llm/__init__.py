"""Operators that prepare large text collections for language-model training.

Every operator takes a DataFrame of documents (an integer id and a text) and
reads whole texts.  A NULL text counts as an empty one.  Only the id and text
columns are used, so other columns, whatever their names, never interfere.
"""
