"""Operators that turn raw text into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` column and a
``text`` column, and ignores other columns. ``jobs`` applies each operator to a folder of tables.
Nothing outside this subpackage depends on it.
"""
