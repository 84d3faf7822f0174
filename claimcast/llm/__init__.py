"""Text operators for preparing language-model training data.

Each module holds one operator: a function on DataFrames with its own columns
and parameters, and a thin query that applies it to a table of a data folder.
Tables are ``documents`` (doc_id, text, source, ...), ``pages`` (page_id, url,
html), ``conversations`` (conv_id, turn, role, text) and ``benchmark``
(item_id, text).
"""
