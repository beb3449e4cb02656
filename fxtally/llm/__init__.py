"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id``, ``text`` and, where an operator requires them, ``source``, ``lang``
and ``n_chars``. Null text is treated as empty. Additional columns may have any name: an operator either
ignores them or passes them through, overwriting only those that share a name with an output column.
"""
