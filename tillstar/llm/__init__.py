"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Install its dependencies with the optional ``llm`` extra.
"""
