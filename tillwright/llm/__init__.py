"""Operators that prepare text, conversations and embeddings as training data for language models.

Operators take and return DataFrames. Those that add columns overwrite input columns of the same name and pass all
others through; the rest read only their documented columns. Nothing else in the library depends on this package.
"""
