"""Text corpus preprocessing for language model training.

Operators take either a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, or just a text column.
``jobs`` runs each operator on a data directory. Nothing else in the library depends on this package.
"""
