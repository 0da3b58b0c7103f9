"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library imports this package. ``jobs`` applies each operator to a data folder.
"""
