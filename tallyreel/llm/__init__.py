"""Text and embedding preprocessing for language model training; see README.md in this package.

Document tables have ``doc_id`` and ``text`` columns; embedding tables have ``vec_id`` and
``embedding``. Extra columns never affect an operator, regardless of their names. Reporting
operators return only their own columns, while filters and transforms return exactly the input
columns. Empty input produces an empty result.
"""
