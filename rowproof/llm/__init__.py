"""Operators that prepare a web corpus for training language models.

Documents are rows with a bigint ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html``. Null text is always treated as an empty string. Operators that filter or edit documents
preserve all input columns, regardless of name; all others ignore extra columns.
"""
