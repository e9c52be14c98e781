"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Null text is treated as empty, and text is never truncated.
* Rows with the same ``doc_id`` and ``text`` are one document, and each row gets that document's result. Rows
  that share only the id are different documents. A null id is valid and sorts last.
* Other columns pass through regardless of name, except that a result column overwrites one with the same name.
* An empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
