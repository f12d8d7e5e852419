"""Operators that turn raw documents, web pages and embeddings into language-model training data.

Row-wise operators return the input columns, or those listed in ``keep``, followed by their output
columns. An output column replaces any input column with the same name.
"""
